"""Inventory reports and cross-table consistency checks for the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, isnotnull, lit, try_divide

from pitchlake.functions.paths import artifact_folder, is_artifact, parse_numeric_id
from pitchlake.functions.times import parse_start, seconds_between
from pitchlake.operators.keyed import sum_by_key, flag_presence, lookup_join, not_in
from pitchlake.operators.ordered import with_running_totals, with_previous
from pitchlake.schemas import FIXTURE_VERSION
from pitchlake.sources.fixtures import latest_fixtures

_VALID_MONTH_PATTERN = r"^(19|20)[0-9]{2}(0[1-9]|1[0-2])\z"


def list_season_ids(seasons: DataFrame) -> DataFrame:
    """List each tournament's distinct season IDs, sorted as strings, and its highest numeric ID."""
    return seasons.groupBy("tournament_name").agg(
        expr("sort_array(collect_list(DISTINCT id)) AS ids"),
        expr("count(DISTINCT id) AS season_count"),
        expr("count(*) - count(DISTINCT id) AS repeated_rows"),
        expr("count(DISTINCT run_id) AS run_count"),
        F.max(parse_numeric_id(col("id"))).alias("current_id"),
    )


def months(season_matches: DataFrame) -> DataFrame:
    """List each season's stored months and the calendar months missing between them."""
    month_index_expr = "int(left(date, 4)) * 12 + int(right(date, 2)) - 1"
    valid_index_expr = (
        f"if(date RLIKE r'{_VALID_MONTH_PATTERN}', {month_index_expr}, NULL)"
    )
    month_range_expr = (
        "transform(sequence(first, last), i -> string(i DIV 12 * 100 + i % 12 + 1))"
    )
    return (
        season_matches.groupBy("season_id")
        .agg(
            expr("sort_array(collect_list(DISTINCT date)) AS months"),
            expr("count(DISTINCT match_id) AS matches"),
            expr(f"min({valid_index_expr}) AS first"),
            expr(f"max({valid_index_expr}) AS last"),
        )
        .selectExpr(
            "season_id",
            "months",
            "matches",
            f"coalesce(array_except({month_range_expr}, months), array()) AS missing_months",
        )
    )


def coverage(
    seasons: DataFrame,
    season_matches: DataFrame,
    monthly_matches: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Compute the count and fraction of finished matches with an event document per season."""
    matches = (
        flag_presence(
            season_matches, _get_artifact_folders(objects), ["match_path"], "saved"
        )
        .filter("match_id IS NOT NULL")
        .groupBy("season_id", "match_id")
        .agg(bool_or("saved").alias("saved"))
    )
    totals = (
        lookup_join(matches, latest_fixtures(monthly_matches, "status"), ["match_id"])
        .groupBy("season_id")
        .agg(
            expr("count(*) AS matches"),
            expr("count_if(status = 'finished') AS finished"),
            expr("count_if(status = 'finished' AND saved) AS covered"),
        )
    )
    tournament_seasons = seasons.selectExpr(
        "tournament_name", "id AS season_id"
    ).distinct()
    return (
        lookup_join(tournament_seasons, totals, ["season_id"])
        .fillna(0)
        .withColumn("coverage", try_divide("covered", "finished"))
    )


def find_inconsistencies(
    seasons: DataFrame,
    season_matches: DataFrame,
    monthly_matches: DataFrame,
    scrape_runs: DataFrame,
    objects: DataFrame,
) -> DataFrame:
    """Return ``(issue, subject)`` rows for partial writes, orphaned data and missing files."""
    artifacts = _get_artifact_folders(objects)
    routes = season_matches.select("match_id", "match_path").distinct()
    counts_by_match = sum_by_key(
        ["match_id"],
        flag_presence(routes, artifacts, ["match_path"], "saved").selectExpr(
            "match_id", "1 AS paths", "int(saved) AS files"
        ),
        monthly_matches.selectExpr("id AS match_id", "1 AS fixtures"),
        scrape_runs.filter("is_scrapped").selectExpr("match_id", "1 AS saves"),
    )
    issues_expr = """array(
        if(paths > 0 AND fixtures = 0, 'no_fixture', NULL),
        if(paths = 0 AND fixtures > 0, 'no_routing', NULL),
        if(paths > 1, 'several_paths', NULL),
        if(saves > 0 AND files = 0, 'lost_artifact', NULL))"""
    match_issues = counts_by_match.filter("match_id IS NOT NULL").selectExpr(
        f"explode(array_compact({issues_expr})) AS issue", "string(match_id) AS subject"
    )
    referenced_seasons = season_matches.selectExpr("season_id AS id").distinct()
    season_issues = not_in(referenced_seasons, seasons, ["id"]).selectExpr(
        "'unknown_season'", "id"
    )
    orphaned_artifacts = not_in(artifacts, season_matches, ["match_path"])
    return match_issues.union(season_issues).union(
        orphaned_artifacts.selectExpr("'stray_artifact'", "path")
    )


def find_start_time_changes(monthly_matches: DataFrame) -> DataFrame:
    """Return changes to each match's start time between consecutive valid stored versions."""
    old_start = col("old_start")
    new_start = col("new_start")
    versions = (
        monthly_matches.selectExpr("id", *FIXTURE_VERSION, "starttime AS new_start")
        .filter(isnotnull("id") & parse_start(new_start).isNotNull())
        .distinct()
    )
    transitions = with_previous(
        versions, ["id"], FIXTURE_VERSION, "new_start", "old_start"
    )
    changes = with_running_totals(
        transitions.filter(old_start != new_start),
        ["id"],
        FIXTURE_VERSION,
        change_no=lit(1),
    )
    return changes.select(
        "id",
        "change_no",
        old_start,
        new_start,
        seconds_between(parse_start(old_start), parse_start(new_start))
        .cast("bigint")
        .alias("shift_seconds"),
        "run_id",
        expr("left(old_start, 7) != left(new_start, 7) AS month_changed"),
    )


def _get_artifact_folders(objects: DataFrame) -> DataFrame:
    path = col("path")
    return objects.filter(is_artifact(path)).select(
        path, artifact_folder(path).alias("match_path")
    )
