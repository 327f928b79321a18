"""Summaries of run results, read from the store."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from pitchlake.extract.documents import (
    document_schema,
    event_count,
    events_schema,
    parse_artifacts,
)
from pitchlake.functions.json import with_json
from pitchlake.functions.paths import artifact_folder, is_artifact
from pitchlake.operators.keyed import sum_by_key, lookup_join, only_in
from pitchlake.plans.events import MATCH_KEY, with_outcome
from pitchlake.plans.run import STATUSES, Run
from pitchlake.plans.selection import select_matches
from pitchlake.sources.files import list_files, with_content
from pitchlake.sources.store import Store

logger = logging.getLogger(__name__)


def summarize_by_tournament(store: Store, run: Run) -> DataFrame:
    """Count seasons, rows written by the run and matches by status for each tournament."""
    seasons = store.table("seasons")
    new_match_counts = (
        store.run_rows("season_matches", run.run_id).groupBy("season_id").count()
    )
    season_counts = seasons.groupBy(
        "tournament_name", col("id").alias("season_id")
    ).agg(count_if(col("run_id") == run.run_id).alias("seasons_written"))
    write_counts = lookup_join(
        season_counts, new_match_counts, ["season_id"]
    ).selectExpr(
        "tournament_name",
        "1 AS season_count",
        "seasons_written",
        "count AS match_rows_written",
    )
    matches = select_matches(store.table("season_matches"), seasons, run)
    status_flags = with_outcome(
        matches.select("tournament_name", *MATCH_KEY).distinct(),
        store.run_rows("match_outcomes", run.run_id),
    ).selectExpr(
        "tournament_name",
        *(f"int(status = '{status}') AS {status}" for status in STATUSES),
    )
    return sum_by_key(["tournament_name"], write_counts, status_flags)


def per_season(store: Store, run_id: str) -> DataFrame:
    """Count routing rows, rows the run wrote to each match table, and documents per season."""
    routes = store.table("season_matches")
    route_counts = routes.select(
        "season_id",
        lit(1).alias("match_rows"),
        (col("run_id") == run_id).cast("int").alias("new_match_rows"),
    )
    new_fixtures = (
        store.run_rows("monthly_matches", run_id)
        .groupBy(col("id").alias("match_id"))
        .agg(F.count("*").alias("new_fixture_rows"))
    )
    matches = routes.select("season_id", "match_id").distinct()
    fixture_counts = lookup_join(matches, new_fixtures, ["match_id"], "inner").drop(
        "match_id"
    )
    match_paths = routes.select("season_id", "match_path").distinct()
    paths_with_artifacts = only_in(
        match_paths, store.artifacts.versions(), ["match_path"]
    )
    return sum_by_key(
        ["season_id"],
        route_counts,
        fixture_counts,
        paths_with_artifacts.selectExpr("season_id", "1 AS artifacts"),
    )


def list_written_items(store: Store, *run_ids: str) -> DataFrame:
    """List the seasons, months and documents written by each of the given runs."""
    items = [
        store.table("seasons").selectExpr(
            "run_id", "'season' AS kind", "season_prefix AS item"
        ),
        store.table("season_matches").selectExpr(
            "run_id", "'month'", "season_id || '/' || date"
        ),
        store.artifacts.versions().selectExpr("run_id", "'artifact'", "match_path"),
    ]
    return (
        reduce(DataFrame.union, items).filter(col("run_id").isin(*run_ids)).distinct()
    )


def count_outcomes_by_reason(store: Store, run_id: str) -> DataFrame:
    """Count the run's tournament, month and match outcomes by status and reason."""
    outcomes = (
        store.run_rows(f"{unit}_outcomes", run_id).selectExpr(
            f"'{unit}' unit", "status", "reason"
        )
        for unit in ("tournament", "month", "match")
    )
    return (
        reduce(DataFrame.union, outcomes)
        .groupBy("unit", "status", "reason")
        .agg(F.count("*").alias("items"))
    )


def record_failures(store: Store, run_id: str) -> DataFrame:
    """Write the run's failures to ``run_failures`` and log failure counts for alerting."""
    sources_by_step = {
        "seasons": (
            "tournament_outcomes",
            "tournament_name AS item",
            "bigint(NULL) AS match_id",
        ),
        "matches": ("month_outcomes", "season_id || '/' || date", "NULL"),
        "events": ("match_outcomes", "match_path", "match_id"),
    }
    failures = (
        store.run_rows(table, run_id)
        .filter("status = 'failed'")
        .selectExpr(f"'{step}' AS step", *item_exprs, "reason", "capture_id", "run_id")
        for step, (table, *item_exprs) in sources_by_step.items()
    )
    store.write("run_failures", reduce(DataFrame.union, failures).distinct())
    stored_failures = store.run_rows("run_failures", run_id).drop("run_id")
    for step, reason, count in sorted(
        stored_failures.groupBy("step", "reason").count().collect()
    ):
        logger.warning(
            "run=%s step=%s reason=%s failed=%d", run_id, step, reason, count
        )
    return stored_failures


def summarize_by_match(store: Store, *run_ids: str) -> DataFrame:
    """Return the written row count and outcome of each match that a run listed or selected."""
    key_cols = ["run_id", *MATCH_KEY]
    run_filter = col("run_id").isin(*run_ids)
    routes = store.table("season_matches").filter(run_filter).select(*key_cols)
    outcomes = store.table("match_outcomes").filter(run_filter)
    return (
        outcomes.unionByName(routes, allowMissingColumns=True)
        .groupBy(*key_cols)
        .agg(
            expr("count_if(status IS NULL) AS rows_written"),
            expr("max(status) AS status"),
            expr("max(event_count) AS event_count"),
        )
    )


def get_document_event_counts(store: Store, run_id: str) -> DataFrame:
    """Return the run's match outcomes with the event count of each path's current document."""
    schema = document_schema(events_schema("event_id"))
    existing_objects = store.artifacts.objects(without_run=run_id)
    old_counts = parse_artifacts(existing_objects, schema).select(
        artifact_folder(col("path")).alias("match_path"),
        event_count().alias("old_count"),
    )
    outcomes = store.run_rows("match_outcomes", run_id)
    new_counts = outcomes.groupBy("match_path").agg(
        F.max("event_count").alias("new_count")
    )
    return lookup_join(
        lookup_join(outcomes, new_counts, ["match_path"]), old_counts, ["match_path"]
    ).selectExpr(
        *MATCH_KEY,
        "status",
        "replaced",
        "coalesce(new_count, old_count) AS event_count",
    )


def get_file_event_counts(store: Store, run_id: str) -> DataFrame:
    """Return the run's match outcomes with event counts read from the document files."""
    artifact_files = list_files(store.spark, store.documents).filter(
        is_artifact(col("path"))
    )
    schema = document_schema(events_schema("event_id"))
    counts = with_json(
        with_content(artifact_files, store.documents), "content", schema, "document"
    ).select(
        artifact_folder(col("path")).alias("match_path"),
        event_count().alias("event_count"),
    )
    outcomes = store.run_rows("match_outcomes", run_id).select(*MATCH_KEY, "status")
    return lookup_join(outcomes, counts, ["match_path"])
