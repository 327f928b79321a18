"""The events step: parse match pages into one event document per match and write audit rows."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    expr,
    isnotnull,
    lit,
    struct,
    when,
)

from pitchlake.extract.match_pages import with_artifact
from pitchlake.functions.paths import artifact_path
from pitchlake.functions.times import has_happened, time_literal
from pitchlake.operators.keyed import lookup_join, only_in
from pitchlake.plans.run import Run, StepReport, record_outcomes, report_step
from pitchlake.plans.selection import select_matches
from pitchlake.session import run_concurrently
from pitchlake.sources.fixtures import latest_fixtures
from pitchlake.sources.store import Store
from pitchlake.traffic.captures import CapturedTraffic
from pitchlake.workspace import stage, stage_with_metrics, transient

MATCH_KEY = ("match_id", "match_path")
# Two matches can only collide on a path if it doesn't end in the id of one of them.
_PATH_MISMATCH_CONDITION = "NOT endswith(match_path, '/' || match_id)"


def save_events(store: Store, recording: CapturedTraffic, run: Run) -> StepReport:
    """Save an event document for each selected match that has been played and has none yet.

    A document exists if its file is present, regardless of the writer, or if it is in the history.
    A forced run also overwrites existing documents, but only if the new page parses. Every match
    gets a row in ``match_outcomes``, with the reason if it wasn't saved, and one in ``scrape_runs``.
    Documents from an earlier attempt of the same run are kept and still count as saved.
    """
    start_time = time.monotonic()
    spark = store.spark
    artifacts = store.artifacts
    selected = select_matches(
        store.table("season_matches"), store.table("seasons"), run
    )
    matches = selected.select(*MATCH_KEY).distinct()
    uncatalogued_count = count("foreign_time")
    with transient(spark):
        (plan, plan_metrics), saved_at = run_concurrently(
            spark,
            lambda: stage_with_metrics(
                _plan_matches(store, recording, matches, run),
                foreign=uncatalogued_count,
            ),
            artifacts.next_time,
        )
        if plan_metrics["foreign"]:
            artifacts.adopt(_get_uncatalogued_files(plan))
        pages = lookup_join(
            plan, recording.match_pages(plan.filter("reason IS NULL")), ["capture_id"]
        )
        results, parse_metrics = stage_with_metrics(
            _parse_match_pages(recording.with_body(pages)),
            documents=count("content"),
            misfiled=expr(f"count_if(status = 'saved' AND {_PATH_MISMATCH_CONDITION})"),
        )
        if parse_metrics["misfiled"]:
            results = stage(_resolve_path_conflicts(results, run))
        documents = results.filter("content IS NOT NULL")
        outcomes = results.drop("content")

        def save_and_audit() -> int:
            num_written = parse_metrics["documents"] and artifacts.save(
                documents, run.run_id, saved_at, overwrite=run.force_events
            )
            store.write("scrape_runs", _build_audit_rows(selected, outcomes, run))
            return num_written

        status_counts, num_written = run_concurrently(
            spark,
            lambda: record_outcomes(store, "match_outcomes", outcomes, run),
            save_and_audit,
        )
    return report_step("events", run, start_time, status_counts, num_written)


def with_start_time(
    matches: DataFrame, monthly_matches: DataFrame, as_of: datetime
) -> DataFrame:
    """Add the latest ``starttime``, whether a fixture was ``found``, and ``has_happened``."""
    start_times = latest_fixtures(monthly_matches, "starttime").withColumn(
        "found", lit(True)
    )
    return lookup_join(matches, start_times, ["match_id"]).withColumns(
        {
            "found": isnotnull("found"),
            "has_happened": has_happened(col("starttime"), as_of),
        }
    )


def with_outcome(matches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Join matches to their ``match_outcomes`` rows, including matches with a null id."""
    return lookup_join(matches, outcomes, MATCH_KEY, "inner", nulls_match=True)


def _plan_matches(
    store: Store, recording: CapturedTraffic, matches: DataFrame, run: Run
) -> DataFrame:
    """Determine each match's capture, or the reason not to load one, using metadata only.

    ``foreign_time`` is the modification time of a file missing from the catalogue.
    """

    def filter_to_selection(df: DataFrame, join_key: str, match_col: str) -> DataFrame:
        selected_keys = matches.select(col(match_col).alias(join_key))
        return only_in(df, selected_keys, [join_key]) if run.is_narrowed else df

    is_current_run = col("run_id").eqNullSafe(run.run_id)
    version_summary = (
        filter_to_selection(store.artifacts.versions(), "match_path", "match_path")
        .groupBy("match_path")
        .agg(
            bool_or(~col("catalogued")).alias("inherited"),
            bool_and(is_current_run).alias("only_ours"),
            F.max(when(is_current_run, struct("match_id", "event_count"))).alias(
                "earlier"
            ),
        )
    )
    captures = filter_to_selection(
        recording.newest("events", run.captured_before), "match_id", "match_id"
    )
    fixtures = filter_to_selection(store.table("monthly_matches"), "id", "match_id")
    matches_with_start = with_start_time(matches, fixtures, run.as_of or run.created_ts)
    file_time = store.artifacts.file_time(expr("if(inherited, NULL, match_path)"))
    return (
        lookup_join(
            lookup_join(matches_with_start, version_summary, ["match_path"]),
            captures,
            ["match_id"],
        )
        .withColumn("file_time", file_time)
        .selectExpr(
            *MATCH_KEY,
            "capture_id",
            "inherited IS TRUE OR file_time IS NOT NULL AND only_ours IS NOT TRUE AS stored",
            "if(inherited IS NULL, file_time, NULL) AS foreign_time",
            "earlier.event_count AS earlier_event_count",
            f"""CASE WHEN has_happened IS NULL THEN 'bad_start'
                     WHEN NOT has_happened THEN 'not_played'
                     WHEN earlier.match_id = match_id AND file_time IS NOT NULL THEN 'resumed'
                     WHEN stored AND NOT {run.force_events} THEN 'already_stored'
                     WHEN match_id IS NULL THEN 'no_id'
                     WHEN capture_id IS NULL THEN 'no_capture' END AS reason""",
        )
    )


def _get_uncatalogued_files(plan: DataFrame) -> DataFrame:
    return (
        plan.filter("foreign_time IS NOT NULL")
        .groupBy(artifact_path(col("match_path")).alias("path"))
        .agg(F.max("foreign_time").alias("modified_at"))
    )


def _parse_match_pages(pages: DataFrame) -> DataFrame:
    return (
        with_artifact(pages)
        .withColumn("reason", expr("coalesce(reason, nullif(verdict, 'ok'))"))
        .selectExpr(
            *MATCH_KEY,
            """CASE WHEN reason IS NULL OR reason = 'resumed' THEN 'saved'
                    WHEN reason IN ('not_played', 'already_stored') THEN 'skipped'
                    ELSE 'failed' END AS status""",
            "nullif(reason, 'resumed') AS reason",
            "status = 'saved' AND stored AS replaced",
            "if(status = 'saved', coalesce(event_count, earlier_event_count), NULL) AS event_count",
            "if(status = 'skipped' OR reason = 'bad_start', NULL, capture_id) AS capture_id",
            "content",
        )
    )


def _resolve_path_conflicts(results: DataFrame, run: Run) -> DataFrame:
    """Keep the document with the highest match id when several would be saved to the same path.

    The other matches are marked as skipped. In a forced run they count as saved.
    """
    is_saved = col("status") == "saved"
    path_owners = (
        results.filter(is_saved)
        .groupBy("match_path")
        .agg(F.max(struct("match_id", "event_count")).alias("winner"))
    )
    is_superseded = is_saved & (col("match_id") != col("winner.match_id"))
    is_skipped = is_superseded & lit(not run.force_events)
    resolved_cols = {
        "status": when(is_skipped, "skipped").otherwise(col("status")),
        "reason": when(is_skipped, "path_taken").otherwise(col("reason")),
        "event_count": when(is_saved & ~is_skipped, col("winner.event_count")),
        "content": when(~is_superseded, col("content")),
    }
    return (
        lookup_join(results, path_owners, ["match_path"])
        .withColumns(resolved_cols)
        .drop("winner")
    )


def _build_audit_rows(selected: DataFrame, outcomes: DataFrame, run: Run) -> DataFrame:
    """Build audit rows. ``is_scrapped`` is true if saved, false if failed and null if skipped."""
    scraped_expr = (
        "max(CASE status WHEN 'saved' THEN true WHEN 'failed' THEN false END)"
    )
    return (
        with_outcome(selected, outcomes)
        .groupBy(
            col("tournament_name").alias("tournaments"), "season_id", "date", "match_id"
        )
        .agg(expr(scraped_expr).alias("is_scrapped"))
        .withColumns(
            {
                "created_ts": time_literal(run.created_ts),
                "scrape_run_id": lit(run.run_id),
            }
        )
    )
