"""Select the seasons and matches to process, for a single `Run` or a table of run settings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from pitchlake.functions.paths import parse_numeric_id, parent_name
from pitchlake.operators.keyed import lookup_join, salted_join
from pitchlake.plans.run import SHORT_ID_LENGTH, Run, month_of_date

MATCH_COLUMNS = ("match_id", "match_path", "match_url", "date", "season_id")


def select_seasons(seasons: DataFrame, run: Run) -> DataFrame:
    """Return the distinct ``(season_id, season_prefix)`` pairs for the run's matches step."""
    selected = seasons.filter(run.tournament_filter())
    if run.season:
        selected = selected.filter(col("id") == run.season)
    return selected.selectExpr("id AS season_id", "season_prefix").distinct()


def select_matches(
    season_matches: DataFrame, seasons: DataFrame, run: Run
) -> DataFrame:
    """Return the run's matches in known seasons with ``tournament_name``, keeping duplicates."""
    tournament_lookup = seasons.filter(run.tournament_filter()).selectExpr(
        "id AS season_id", "tournament_name"
    )
    selected = season_matches.filter(run.match_filter())
    return lookup_join(
        selected, tournament_lookup.distinct(), ["season_id"], "inner"
    ).select("tournament_name", *MATCH_COLUMNS)


def resolve_settings(run_settings: DataFrame) -> DataFrame:
    """Add each run's effective force flags and ``selection``, using the same rules as `Run`."""
    selection_expr = """CASE WHEN start_date != '' AND end_date != '' THEN 'range'
                        WHEN season_filter != '' THEN 'season'
                        WHEN match_filter != '' THEN 'match' ELSE 'all' END"""
    is_range = col("selection") == "range"
    return run_settings.selectExpr(
        "*",
        f"left(run_id, {SHORT_ID_LENGTH}) AS short_id",
        "force_refresh_seasons AS force_seasons",
        "force_seasons OR force_refresh_matches AS force_matches",
        "force_matches OR force_refresh_events AS force_events",
        f"{selection_expr} AS selection",
    ).withColumns(
        {
            "first_month": when(is_range, month_of_date(col("start_date"))),
            "last_month": when(is_range, month_of_date(col("end_date"))),
        }
    )


def matches_for_runs(
    run_settings: DataFrame, season_matches: DataFrame, seasons: DataFrame
) -> DataFrame:
    """Return the matches selected by each run.

    Joining on tournament and then filtering would produce the Cartesian product of its runs and
    matches. Instead, each run's filter is converted to month, season or match join keys, and each
    match is expanded to one row per key type, so an equi-join produces only the required pairs.
    """
    runs = resolve_settings(run_settings)
    matches = select_matches(season_matches, seasons, Run())
    months = matches.select("tournament_name", "date").distinct()
    month_keys = (
        lookup_join(
            runs.filter("selection IN ('range', 'all')"),
            months,
            ["tournament_name"],
            "inner",
        )
        .filter("selection = 'all' OR date BETWEEN first_month AND last_month")
        .selectExpr("run_id", "tournament_name", "'month' AS scope", "date AS name")
    )
    id_keys = runs.filter("selection IN ('season', 'match')").selectExpr(
        "run_id",
        "tournament_name",
        "selection AS scope",
        "if(selection = 'season', season_filter, match_filter) AS name",
    )
    keyed_matches = matches.distinct().selectExpr(
        "*",
        "stack(3, 'month', date, 'season', season_id, 'match', string(match_id)) AS (scope, name)",
    )
    run_keys = month_keys.unionByName(id_keys)
    return salted_join(
        keyed_matches, run_keys, ["tournament_name", "scope", "name"]
    ).select("run_id", *MATCH_COLUMNS)


def seasons_for_runs(run_settings: DataFrame, seasons: DataFrame) -> DataFrame:
    """Return each run's seasons and their count, flagging the highest numeric ID as current.

    A run selects either a whole tournament (empty ``scope``) or a single season. Totals are
    aggregated once per tournament and scope rather than once per run.
    """
    join_keys = ["tournament_name", "scope"]
    scoped_seasons = (
        seasons.selectExpr(
            "tournament_name", "id", "season_prefix", "explode(array('', id)) AS scope"
        )
        .distinct()
        .withColumn("prefix_id", parent_name(col("season_prefix")))
    )
    totals = scoped_seasons.groupBy(*join_keys).agg(
        count("*").alias("total"),
        F.max(parse_numeric_id(col("id"))).alias("current_id"),
    )
    runs = run_settings.selectExpr(
        "run_id", "tournament_name", "ifnull(season_filter, '') scope"
    )
    return salted_join(
        scoped_seasons, lookup_join(runs, totals, join_keys, "inner"), join_keys
    ).selectExpr(
        "run_id",
        "id",
        "season_prefix",
        "prefix_id",
        "total",
        "id <=> string(current_id) AS is_current",
    )
