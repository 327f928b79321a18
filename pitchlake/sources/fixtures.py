"""Current fixture state, derived from the per-run versions in ``monthly_matches``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode_outer, isnull, when

from pitchlake.functions.json import json_type
from pitchlake.operators.keyed import get_latest_records
from pitchlake.schemas import FIXTURE_VERSION, TABLE_SCHEMAS
from pitchlake.sources.tables import write_split_tables
from pitchlake.sources.upsert import UpsertTable


def latest_fixtures(monthly_matches: DataFrame, *columns: str) -> DataFrame:
    """Return ``match_id`` and the given columns from each match's latest row, preserving nulls."""
    versions = monthly_matches.filter("id IS NOT NULL").select(
        col("id").alias("match_id"), *columns, *FIXTURE_VERSION
    )
    return get_latest_records(versions, ["match_id"], FIXTURE_VERSION).select(
        "match_id", *columns
    )


def get_final_scores(monthly_matches: DataFrame) -> DataFrame:
    """Return team ids and scores where a match's latest row is finished and none is null."""
    columns = ["home_team_id", "away_team_id", "home_score", "away_score"]
    fixtures = latest_fixtures(monthly_matches, "status", *columns)
    return fixtures.filter("status = 'finished'").dropna(subset=columns).drop("status")


def open_current_fixtures(spark: SparkSession, path: str) -> UpsertTable:
    """Open the upsert table that holds the latest row for each match."""
    return UpsertTable(
        spark, path, TABLE_SCHEMAS["monthly_matches"], ["id"], FIXTURE_VERSION
    )


def extract_new_fields(fixtures: DataFrame) -> DataFrame:
    """Explode the fields added by the source into one row per match and field.

    A match with no new fields produces a single row with null field columns.
    """
    value = col("value")
    return (
        fixtures.select("id", explode_outer("new_fields").alias("field", "value"))
        .withColumn("json_type", when(value.isNotNull(), json_type(value)))
        .selectExpr(
            "* EXCEPT (value)",
            "if(json_type = 'boolean', value::boolean, NULL) AS boolean_value",
            "if(json_type = 'number', value::double, NULL) AS number_value",
            "if(json_type = 'string', value::string, NULL) AS text_value",
            """bigint(CASE json_type
                      WHEN 'array' THEN size(value::array<variant>)
                      WHEN 'object' THEN size(value::map<string, variant>) END) AS size""",
        )
    )


def compact(monthly_matches: DataFrame, location: str) -> DataFrame:
    """Write each match's latest row and version count, routing null ids to ``without_id``."""
    versions = monthly_matches.filter("id IS NOT NULL").dropDuplicates(
        ["id", *FIXTURE_VERSION]
    )
    latest = get_latest_records(versions, ["id"], FIXTURE_VERSION, versions=count("*"))
    tables = write_split_tables(
        latest.unionByName(
            monthly_matches.filter("id IS NULL"), allowMissingColumns=True
        ),
        location,
        when(isnull("id"), "without_id").otherwise("fixtures"),
        {"fixtures": latest.columns, "without_id": monthly_matches.columns},
    )
    return tables["fixtures"]
