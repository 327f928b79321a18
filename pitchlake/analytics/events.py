"""Build event, tag count and formation tables from event documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from pitchlake.extract.documents import (
    get_latest_documents,
    document_schema,
    event_fields,
    events_schema,
    parse_artifacts,
)
from pitchlake.operators.keyed import get_latest_records
from pitchlake.schemas import OBJECT_VERSION
from pitchlake.sources.tables import write_split_tables

_TABLE_COLUMNS = (
    "event_id",
    "minute",
    "second",
    "team_id",
    "player_id",
    "type",
    "successful",
    "x",
    "y",
    "end_x",
    "end_y",
)


def write_event_table(objects: DataFrame, location: str) -> DataFrame:
    """Write one typed row per event in the latest documents and quarantine malformed documents."""
    schema = document_schema(events_schema(*_TABLE_COLUMNS, "qualifiers"))
    # Malformed documents are deduplicated by path, so each one yields a single row.
    documents = parse_artifacts(objects, schema).selectExpr(
        "match_id",
        "if(match_id IS NULL, path, NULL) AS unreadable_path",
        "if(match_id IS NULL, content, NULL) AS content",
        *OBJECT_VERSION,
        "document.matchCentreData.events",
    )
    events = (
        get_latest_records(documents, ["match_id", "unreadable_path"], OBJECT_VERSION)
        .selectExpr(
            "* EXCEPT (events)", "posexplode_outer(events) AS (event_pos, event)"
        )
        .filter("event_pos IS NOT NULL OR match_id IS NULL")
        .selectExpr(
            "* EXCEPT (event)",
            *event_fields(*_TABLE_COLUMNS),
            "coalesce(event.qualifiers.name, array()) AS qualifiers",
        )
    )
    tables = write_split_tables(
        events,
        location,
        expr("if(match_id IS NULL, 'quarantine', 'events')"),
        {
            "events": ["match_id", "event_pos", *_TABLE_COLUMNS, "qualifiers"],
            "quarantine": ["path", "modified_at", "content"],
        },
    )
    return tables["events"]


def tag_counts(objects: DataFrame) -> DataFrame:
    """Count tag usage per team. Codes vary by document, so each document's own mapping is used."""
    documents = get_latest_documents(
        objects,
        document_schema(
            events_schema("team_id", "tags"),
            "matchCentreEventTypeJson map<string, bigint>",
        ),
        "document.matchCentreData.events",
        "sort_array(map_entries(document.matchCentreEventTypeJson)) AS dictionary",
    )
    # The dictionary is sorted by name, so a shared code resolves to the name that sorts first.
    tag_expr = "get(names, int(array_position(codes, code)) - 1) AS tag"
    return (
        documents.selectExpr(
            "match_id", "events", "dictionary.key names", "dictionary.value codes"
        )
        .selectExpr("* EXCEPT (events)", "inline(events) AS (team_id, tags)")
        .selectExpr("* EXCEPT (tags)", "explode(tags) AS code")
        .filter("code IS NOT NULL")
        .groupBy("match_id", "team_id", expr(tag_expr))
        .count()
        .groupBy("team_id", "tag")
        .agg(F.sum("count").alias("uses"), count("*").alias("matches"))
    )


def formations(objects: DataFrame) -> DataFrame:
    """Aggregate spells, matches, starts and minutes played by team and formation."""
    spell_fields = "formationId: bigint, startMinute: bigint, endMinute: bigint"
    team_schema = f"struct<teamId: bigint, formations: array<struct<{spell_fields}>>>"
    documents = get_latest_documents(
        objects,
        document_schema(
            f"home: {team_schema}, away: {team_schema}",
            "formationIdNameMappings map<string, string>",
        ),
        "array(document.matchCentreData.home, document.matchCentreData.away) AS teams",
        "document.formationIdNameMappings AS names",
    )
    return (
        documents.selectExpr("match_id", "names", "inline(teams) AS (team_id, spells)")
        .selectExpr("* EXCEPT (spells)", "inline(spells)")
        .groupBy("match_id", "team_id", expr("names[string(formationId)] AS formation"))
        .agg(
            expr("count(*) AS spells"),
            expr("count_if(startMinute = 0) AS starts"),
            expr("sum(greatest(endMinute - startMinute, 0)) AS minutes"),
        )
        .groupBy("team_id", "formation")
        .agg(
            F.sum("spells").alias("spells"),
            count("*").alias("matches"),
            F.sum("starts").alias("starts"),
            F.sum("minutes").alias("minutes"),
        )
    )
