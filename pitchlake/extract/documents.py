"""Typed access to stored event documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pitchlake.functions.json import with_json
from pitchlake.functions.paths import is_artifact
from pitchlake.operators.keyed import get_latest_records
from pitchlake.schemas import OBJECT_VERSION

# Maps each output column to its source event field as (name, data type).
EVENT_COLUMNS = {
    "event_id": ("id", "bigint"),
    "minute": ("minute", "int"),
    "second": ("second", "int"),
    "team_id": ("teamId", "bigint"),
    "player_id": ("playerId", "bigint"),
    "type": ("type", "string"),
    "successful": ("successful", "boolean"),
    "x": ("x", "double"),
    "y": ("y", "double"),
    "end_x": ("endX", "double"),
    "end_y": ("endY", "double"),
    "receiver_id": ("receiverId", "bigint"),
    "qualifiers": ("qualifiers", "array<struct<name: string>>"),
    "tags": ("tags", "array<bigint>"),
}

# The event types that are attempts on goal.
SHOT_TYPES = ("Goal", "SavedShot", "MissedShot", "ShotOnPost")


def document_schema(match_centre_fields: str, *extra_fields: str) -> str:
    """Build a match document's DDL: ``matchId``, ``matchCentreData`` and extra top-level fields."""
    return ", ".join(
        [
            "matchId bigint",
            f"matchCentreData struct<{match_centre_fields}>",
            *extra_fields,
        ]
    )


def events_schema(*columns: str) -> str:
    """Build the DDL for an array of events with the given `EVENT_COLUMNS`."""
    fields = (": ".join(EVENT_COLUMNS[name]) for name in columns)
    return f"events: array<struct<{', '.join(fields)}>>"


def event_fields(*columns: str) -> list[str]:
    """Return SQL expressions that flatten the ``event`` struct into the given `EVENT_COLUMNS`."""
    return [f"event.{EVENT_COLUMNS[name][0]} AS {name}" for name in columns]


def event_count() -> Column:
    """Count the events in ``document``: 0 if the array is missing, null if the document is null."""
    return expr(
        "if(document IS NULL, NULL, coalesce(array_size(document.matchCentreData.events), 0L))"
    )


def parse_artifacts(objects: DataFrame, schema: str) -> DataFrame:
    """Filter stored objects to event documents and add the parsed ``document`` and ``match_id``.

    Both are null unless the content is a JSON object with an integer matchId.
    """
    parsed = with_json(
        objects.filter(is_artifact(col("path"))), "content", schema, "document"
    )
    return parsed.withColumns(
        {
            "match_id": col("document.matchId"),
            "document": expr("if(document.matchId IS NULL, NULL, document)"),
        }
    )


def get_latest_documents(
    objects: DataFrame, schema: str, *select_exprs: str
) -> DataFrame:
    """Select ``select_exprs`` from the latest valid ``document`` for each ``match_id``.

    Documents are parsed in the scan stage, so only the projected columns are shuffled.
    """
    valid_documents = parse_artifacts(objects, schema).filter("match_id IS NOT NULL")
    projected = valid_documents.selectExpr("match_id", *OBJECT_VERSION, *select_exprs)
    return get_latest_records(projected, ["match_id"], OBJECT_VERSION).drop(
        *OBJECT_VERSION
    )


def current_events(objects: DataFrame, *columns: str, where: str = "true") -> DataFrame:
    """Return ``match_id``, ``event_pos`` and ``columns`` for each event in the latest documents.

    ``where`` is a predicate on ``event`` using the source field names, applied before the shuffle.
    The result is partitioned by match, so grouping by match needs no additional shuffle.
    """
    events_expr = f"""array_compact(transform(document.matchCentreData.events,
        (event, pos) -> if({where}, named_struct('pos', pos, 'event', event), NULL))) AS events"""
    documents = get_latest_documents(
        objects, document_schema(events_schema(*columns)), events_expr
    )
    return documents.selectExpr(
        "match_id", "inline(events) AS (event_pos, event)"
    ).selectExpr("match_id", "event_pos", *event_fields(*columns))
