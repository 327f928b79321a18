"""Team and player passing and shooting statistics, and season standings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, try_divide

from pitchlake.extract.documents import SHOT_TYPES, current_events
from pitchlake.operators.keyed import sum_by_key, lookup_join
from pitchlake.operators.ordered import with_rank
from pitchlake.sources.fixtures import get_final_scores


def team_match_stats(objects: DataFrame) -> DataFrame:
    """Compute passing and shooting statistics per match and team."""
    # Each window partition holds only one match's teams; rows are already partitioned by match.
    match_passes = F.sum("passes").over(Window.partitionBy("match_id"))
    return _match_event_counts(objects, "team_id").select(
        "match_id",
        "team_id",
        "passes",
        "completed",
        try_divide("completed", "passes").alias("pass_accuracy"),
        "shots",
        "goals",
        try_divide("passes", match_passes).alias("pass_share"),
    )


def player_season_stats(objects: DataFrame, season_matches: DataFrame) -> DataFrame:
    """Compute each player's totals per season, ranked by goals."""
    match_stats = _match_event_counts(objects, "player_id").selectExpr(
        "1 AS matches", "*"
    )
    totals = sum_by_key(
        ["season_id", "player_id"], _join_seasons(match_stats, season_matches)
    )
    return with_rank(totals, ["season_id"], ["goals"], "goal_rank")


def team_results(monthly_matches: DataFrame) -> DataFrame:
    """Unpivot each final result into two rows, one per team."""
    unpivot_expr = """stack(2, home_team_id, away_team_id, bigint(home_score), bigint(away_score),
                        away_team_id, home_team_id, bigint(away_score), bigint(home_score))
               AS (team_id, opponent_id, goals_for, goals_against)"""
    results = get_final_scores(monthly_matches).filter("home_team_id != away_team_id")
    return results.selectExpr("match_id", unpivot_expr)


def league_tables(monthly_matches: DataFrame, season_matches: DataFrame) -> DataFrame:
    """Compute season standings, ranked by points, then goal difference, then goals scored."""
    results = _join_seasons(team_results(monthly_matches), season_matches).selectExpr(
        "season_id",
        "team_id",
        "1 AS played",
        "int(goals_for > goals_against) AS won",
        "int(goals_for = goals_against) AS drawn",
        "int(goals_for < goals_against) AS lost",
        "goals_for",
        "goals_against",
    )
    totals = sum_by_key(["season_id", "team_id"], results).selectExpr(
        "*", "3 * won + drawn AS points", "goals_for - goals_against AS margin"
    )
    ranked = with_rank(
        totals, ["season_id"], ["points", "margin", "goals_for"], "place"
    )
    return ranked.drop("margin")


def _match_event_counts(objects: DataFrame, group_col: str) -> DataFrame:
    return (
        current_events(objects, group_col, "type", "successful")
        .filter(isnotnull(group_col))
        .groupBy("match_id", group_col)
        .agg(
            expr("count_if(type = 'Pass') AS passes"),
            expr("count_if(type = 'Pass' AND successful) AS completed"),
            expr(f"count_if(type IN {SHOT_TYPES}) AS shots"),
            expr("count_if(type = 'Goal') AS goals"),
        )
    )


def _join_seasons(df: DataFrame, season_matches: DataFrame) -> DataFrame:
    """Join each row to the distinct seasons containing its match, then drop ``match_id``."""
    season_lookup = season_matches.select("season_id", "match_id").distinct()
    return lookup_join(df, season_lookup, ["match_id"], "inner").drop("match_id")
