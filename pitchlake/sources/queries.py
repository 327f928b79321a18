"""Storage jobs over a directory of tables. Outputs go to ``location``, or a scratch directory."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from pitchlake.functions.paths import is_artifact
from pitchlake.session import run_concurrently
from pitchlake.sources import artifacts, files, fixtures
from pitchlake.sources.inputs import read_table, read_tables
from pitchlake.sources.store import MANAGED_TABLES, Store
from pitchlake.workspace import scratch_folder, stage

STORE_TOTALS_SQL = """
    WITH named AS (
        SELECT DISTINCT tournament_name, id FROM seasons
        WHERE :tournament IS NULL OR tournament_name = :tournament
    ),
    per_season AS (
        SELECT season_id, sum(matches) AS matches, count(*) AS months,
               min(struct(date, match_path)) AS opener
        FROM (
            SELECT season_id, date, count(*) AS matches, min(match_path) AS match_path
            FROM (SELECT DISTINCT * EXCEPT (run_id) FROM season_matches)
            GROUP BY season_id, date
        )
        GROUP BY season_id
    ),
    with_fixture AS (
        SELECT tournament_name, count(DISTINCT match_id) AS matches
        FROM (SELECT DISTINCT season_id, match_id FROM season_matches) listed
        SEMI JOIN (SELECT DISTINCT id FROM monthly_matches) fixture ON match_id <=> fixture.id
        JOIN named ON season_id = named.id
        GROUP BY tournament_name
    ),
    totals AS (
        SELECT tournament_name, count(*) AS season_count, zeroifnull(sum(matches)) AS matches,
               zeroifnull(sum(months)) AS months, min(opener).match_path AS first_match_path
        FROM named LEFT JOIN per_season ON season_id = id
        GROUP BY tournament_name
    )
    SELECT totals.tournament_name, season_count, totals.matches, months,
           zeroifnull(with_fixture.matches) AS with_fixture, first_match_path
    FROM totals LEFT JOIN with_fixture ON totals.tournament_name <=> with_fixture.tournament_name
"""


def run_partition_scan(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Import the managed tables into a store partitioned by run, and count the rows read back."""
    store = Store(spark, location or scratch_folder(spark, "store"))
    tables = zip(MANAGED_TABLES, read_tables(spark, data_dir, *MANAGED_TABLES))
    run_concurrently(
        spark, *(partial(store.write_runs, name, df) for name, df in tables)
    )
    id_dfs = (
        store.table(name).select(
            lit(name).alias("table_name"),
            "run_id",
            col("match_id" if name == "season_matches" else "id")
            .cast("string")
            .alias("id"),
        )
        for name in MANAGED_TABLES
    )
    return (
        reduce(DataFrame.unionByName, id_dfs)
        .groupBy("table_name", "run_id")
        .agg(
            count("*").alias("row_count"),
            count_distinct("id").alias("distinct_ids"),
            count_if(isnull("id")).alias("null_ids"),
        )
    )


def compact_fixtures(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Compact the fixture rows of all runs into one table with the latest row per match."""
    compacted = fixtures.compact(
        read_table(spark, data_dir, "monthly_matches"),
        location or scratch_folder(spark, "fixtures"),
    )
    return compacted.selectExpr(
        "id",
        "starttime",
        "status",
        "home_team_name",
        "away_team_name",
        "home_score",
        "away_score",
        "venue.name AS venue_name",
        "run_id",
        "versions",
    )


def artifact_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all stored event documents from the store listing."""
    return artifacts.build_artifact_index(read_table(spark, data_dir, "stored_objects"))


def artifact_file_export(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Export the catalogued event documents as one file per match, and index those files.

    A document with null content is written as an empty file.
    """
    root = location or scratch_folder(spark, "artifacts")
    objects = read_table(spark, data_dir, "stored_objects")
    is_document = is_artifact(col("path"))
    files.write_files(objects.filter(is_document).fillna({"content": ""}), root)
    exported = files.with_content(
        files.list_files(spark, root).filter(is_document), root
    )
    return artifacts.build_artifact_index(exported).drop("modified_at")


def sql_store_totals(
    spark: SparkSession, data_dir: str, *, tournament: str | None = None
) -> DataFrame:
    """Compute per-tournament totals with a SQL query over the store's named views."""
    store = Store(spark, scratch_folder(spark, "store"), history=data_dir)
    return store.sql(STORE_TOTALS_SQL, tournament=tournament)
