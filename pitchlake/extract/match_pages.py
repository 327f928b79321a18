"""Parse HTML match pages, which embed the full match document in a JavaScript assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pitchlake.extract.documents import document_schema, event_count, events_schema
from pitchlake.functions.binding import with_column_once
from pitchlake.functions.html import extract_assigned_object
from pitchlake.functions.json import to_ascii_json, with_json
from pitchlake.functions.urls import DEFAULT_SITE, LIVE, Site
from pitchlake.operators.keyed import get_latest_records
from pitchlake.schemas import BODY_KEY, BODY_VERSION

PAYLOAD_VARIABLE = 'require.config.params["args"]'


def match_pages(bodies: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Filter ``bodies`` to non-null responses fetched from a match URL."""
    return bodies.filter(site.is_kind(col("url"), LIVE)).filter("body IS NOT NULL")


def with_document(pages: DataFrame, schema: str) -> DataFrame:
    """Add the page's parsed ``document`` and a ``verdict``: 'ok', 'no_script' or 'bad_payload'."""
    parsed = with_json(
        _with_literal(pages), "literal", schema, "document", javascript=True
    )
    return parsed.withColumn("verdict", _parse_status("document")).drop("literal")


def with_artifact(pages: DataFrame) -> DataFrame:
    """Add ``content``, the page's full document serialized as ASCII-only JSON, and its ``verdict``.

    ``document_id`` and ``event_count`` are parsed from the serialized content.
    """
    serialized = with_column_once(
        _with_literal(pages), "content", to_ascii_json(col("literal"))
    )
    parsed = with_json(
        serialized, "content", document_schema(events_schema("event_id")), "document"
    )
    return parsed.withColumns(
        {
            "verdict": _parse_status("content"),
            "document_id": col("document.matchId"),
            "event_count": event_count(),
        }
    ).drop("literal", "document")


def get_latest_page_documents(
    bodies: DataFrame,
    schema: str,
    *select_exprs: str,
    where: str = "true",
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Select ``select_exprs`` from each match's last fetched ``document`` satisfying ``where``."""
    parsed = with_document(match_pages(bodies, site), schema)
    projected = parsed.filter(f"document.matchId IS NOT NULL AND {where}").selectExpr(
        "document.matchId AS match_id", *BODY_VERSION, *select_exprs
    )
    return get_latest_records(projected, ["match_id"], BODY_VERSION).drop(*BODY_VERSION)


def validate_pages(bodies: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return the parse status and a document summary for each captured match page."""
    schema = document_schema(
        f"elapsed: string, score: string, {events_schema('event_id')}"
    )
    return (
        with_document(match_pages(bodies, site), schema)
        .select(
            *BODY_KEY,
            "verdict",
            col("document.matchId").alias("match_id"),
            "document.matchCentreData.elapsed",
            "document.matchCentreData.score",
            event_count().alias("event_count"),
        )
        .distinct()
    )


def extract_lineups(bodies: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Extract home and away lineups from each match's last fetched page that has match data."""
    player_fields = (
        "playerId: bigint, name: string, isFirstEleven: boolean, rating: double"
    )
    team_schema = f"struct<teamId: bigint, players: array<struct<{player_fields}>>>"
    teams = get_latest_page_documents(
        bodies,
        document_schema(f"home: {team_schema}, away: {team_schema}"),
        "document.matchCentreData.*",
        where="document.matchCentreData IS NOT NULL",
        site=site,
    )
    return (
        teams.selectExpr(
            "match_id", "stack(2, 'home', home, 'away', away) AS (side, team)"
        )
        .selectExpr(
            "match_id",
            "side",
            "team.teamId",
            "posexplode(team.players) AS (pos, player)",
        )
        .selectExpr(
            "match_id",
            "side",
            "pos AS player_pos",
            "teamId AS team_id",
            "player.playerId AS player_id",
            "player.name",
            "player.isFirstEleven AS is_starter",
            "player.rating",
        )
    )


def _with_literal(pages: DataFrame) -> DataFrame:
    return with_column_once(
        pages, "literal", extract_assigned_object(col("body"), PAYLOAD_VARIABLE)
    )


def _parse_status(result_col: str) -> Column:
    return expr(f"""CASE WHEN literal IS NULL THEN 'no_script'
                 WHEN {result_col} IS NULL THEN 'bad_payload' ELSE 'ok' END""")
