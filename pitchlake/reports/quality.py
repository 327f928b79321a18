"""Data quality checks of stored event documents against paths, newer pages and final scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col, expr

from pitchlake.extract.documents import (
    get_latest_documents,
    document_schema,
    event_count,
    events_schema,
    parse_artifacts,
)
from pitchlake.extract.match_pages import get_latest_page_documents
from pitchlake.functions.paths import parent_name
from pitchlake.functions.urls import DEFAULT_SITE, Site
from pitchlake.sources.fixtures import get_final_scores
from pitchlake.sources.tables import write_split_tables

_EVENTS_FIELD = "document.matchCentreData.events"

# An event is reported as changed if any of these fields differs.
_COMPARED_FIELDS = ("type", "minute", "second", "team_id", "player_id", "successful")


def validate_artifacts(objects: DataFrame, location: str) -> DataFrame:
    """Validate each document, write it to ``valid`` or ``refresh``, and return all verdicts."""
    schema = document_schema(f"elapsed: string, {events_schema('event_id')}")
    verdict_sql = """CASE WHEN document IS NULL THEN 'unreadable'
                      WHEN string(match_id) != folder THEN 'wrong_match'
                      WHEN document.matchCentreData IS NULL THEN 'no_data'
                      WHEN NOT document.matchCentreData.elapsed <=> 'FT' THEN 'unfinished'
                      WHEN event_count = 0 THEN 'no_events' ELSE 'ok' END"""
    derived_columns = {
        "folder": parent_name(col("path")),
        "event_count": event_count(),
        "ids": array_compact(f"{_EVENTS_FIELD}.id"),
    }
    validated = (
        parse_artifacts(objects, schema)
        .withColumns(derived_columns)
        .selectExpr(
            "path",
            f"{verdict_sql} AS verdict",
            "match_id",
            "event_count",
            "if(event_count = 0, 0L, array_size(ids) - size(array_distinct(ids))) repeated_events",
        )
    )
    tables = write_split_tables(
        validated,
        location,
        expr("if(verdict = 'ok', 'valid', 'refresh')"),
        {"valid": validated.columns, "refresh": validated.columns},
    )
    return tables["valid"].unionByName(tables["refresh"])


def find_event_revisions(
    objects: DataFrame, bodies: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the events added, removed or changed between the stored document and latest page."""
    schema = document_schema(events_schema("event_id", *_COMPARED_FIELDS))
    stored = get_latest_documents(objects, schema, f"{_EVENTS_FIELD} AS old")
    fetched = get_latest_page_documents(
        bodies, schema, f"{_EVENTS_FIELD} AS new", site=site
    )
    change_type_sql = """CASE WHEN before IS NULL THEN 'added' WHEN after IS NULL THEN 'removed'
                     WHEN before != after THEN 'changed' END"""
    return (
        stored.join(fetched.hint("merge"), "match_id")
        .selectExpr(
            "match_id", "array_size(old) AS n_old", "posexplode(concat(old, new))"
        )
        .filter("col.id IS NOT NULL")
        .groupBy("match_id", col("col.id").alias("event_id"))
        .agg(
            expr("min_by(col, pos) FILTER (WHERE pos < n_old) AS before"),
            expr("min_by(col, pos) FILTER (WHERE pos >= n_old) AS after"),
        )
        .selectExpr("match_id", "event_id", f"{change_type_sql} AS change")
        .filter("change IS NOT NULL")
    )


def reconcile_scores(objects: DataFrame, monthly_matches: DataFrame) -> DataFrame:
    """Compare the goal counts in each finished match's document with the fixture's final score."""
    documents = get_latest_documents(
        objects,
        document_schema(events_schema("event_id", "team_id", "type")),
        f"filter({_EVENTS_FIELD}, event -> event.type = 'Goal' AND event.id IS NOT NULL) AS goals",
    )
    goal_count_exprs = (
        f"""coalesce(array_size(array_distinct(
            filter(goals, goal -> goal.teamId = {side}_team_id).id)), 0L) AS {side}_goals"""
        for side in ("home", "away")
    )
    return documents.join(get_final_scores(monthly_matches), "match_id").selectExpr(
        "match_id",
        "home_score",
        "away_score",
        *goal_count_exprs,
        "home_goals = home_score AND away_goals = away_score AS agrees",
    )
