"""Extraction queries over a directory of input tables.

Queries that write output use ``location``, or a temporary directory by default.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_json

from pitchlake.extract import dynamic, match_pages, months, seasons
from pitchlake.schemas import BODY_KEY
from pitchlake.sources.inputs import read_table
from pitchlake.workspace import scratch_folder


def _read_response_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "response_bodies")


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"


def season_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the season selector options from all captured season pages."""
    return seasons.extract_season_options(_read_response_bodies(spark, data_dir))


def month_payload_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all captured month payloads into typed match rows."""
    return months.extract_matches(_read_response_bodies(spark, data_dir)).selectExpr(
        *BODY_KEY,
        "match_pos",
        "date",
        "id",
        "starttime",
        "status",
        "home_team_name",
        "away_team_name",
        "home_score",
        "away_score",
        "venue.name AS venue_name",
        "attendance",
    )


def month_payload_dynamic_table(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Write the matches from all payloads to a table with one inferred column per field.

    Variant columns in the returned DataFrame are serialised to JSON so any client can display them.
    """
    path = location or scratch_folder(spark, "matches")
    matches_df = dynamic.write_dynamic_table(
        _read_response_bodies(spark, data_dir), path
    )
    variant_cols = (name for name, dtype in matches_df.dtypes if dtype == "variant")
    return matches_df.withColumns(
        {name: to_json(_quote_identifier(name)) for name in variant_cols}
    )


def month_payload_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types of the source's match objects, and when each was seen."""
    return months.detect_schema_drift(_read_response_bodies(spark, data_dir))


def month_payload_strict_check(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Validate month payloads against the strict rules and quarantine invalid ones."""
    location = location or scratch_folder(spark, "payloads")
    return months.validate_payloads(_read_response_bodies(spark, data_dir), location)


def match_page_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the match document from each captured match page, or report the failure reason."""
    return match_pages.validate_pages(_read_response_bodies(spark, data_dir))


def match_page_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract line-ups from captured match pages, collapsing whitespace and preserving names."""
    return match_pages.extract_lineups(_read_response_bodies(spark, data_dir))
