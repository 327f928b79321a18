"""Team strength: goal margin, adjusted for the strength of the opponents.

With ``edge = rating - 100``, every team satisfies

    (games + 2) * edge - sum of the opponent's edge over its games = goal difference.

The system is symmetric and diagonally dominant by 2, so the conjugate gradient method applies and
each rating's error is at most half the largest residual. Connected components of the match graph
are independent.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from pitchlake.analytics.performance import team_results
from pitchlake.operators.keyed import sum_by_key, lookup_join
from pitchlake.workspace import release_staged, stage, stage_with_metrics

AVERAGE_RATING = 100
# Regularization prior: every team starts with this many draws against an average team.
PRIOR_GAMES = 2

_TOLERANCE = 1e-10
_MAX_ITERATIONS = 10_000


def compute_team_ratings(monthly_matches: DataFrame) -> DataFrame:
    """Compute ratings for all teams from final match results."""
    margin = col("goals_for") - col("goals_against")
    return solve_ratings(team_results(monthly_matches).withColumn("margin", margin))


def solve_ratings(games: DataFrame, tolerance: float = _TOLERANCE) -> DataFrame:
    """Rate the teams of ``(team_id, opponent_id, margin)`` rows, which list each game both ways.

    Conjugate gradients in the form of Chronopoulos and Gear need one Spark action per iteration.
    """
    matchups = stage(
        games.groupBy("team_id", "opponent_id").agg(
            count("*").alias("games"), F.sum("margin").alias("goal_difference")
        )
    )
    teams = sum_by_key(
        ["team_id"], matchups.select("team_id", "games", "goal_difference")
    ).selectExpr(
        "*",
        "0D AS edge",
        "double(goal_difference) AS residual",
        "0D AS direction",
        "0D AS image",
    )
    state, gamma, alpha = None, math.inf, 1.0
    for _ in range(_MAX_ITERATIONS):
        previous_state = state
        state, metrics = stage_with_metrics(
            _with_matrix_vector_product(teams, matchups),
            energy=expr("sum(residual * scaled)"),
            curvature=expr("sum(product * scaled)"),
            worst=expr("max(abs(residual))"),
        )
        release_staged(previous_state)
        if (metrics["worst"] or 0) <= tolerance:
            release_staged(matchups)
            rating = f"{AVERAGE_RATING} + edge AS rating"
            return state.selectExpr("team_id", "games", "goal_difference", rating)
        beta = metrics["energy"] / gamma
        gamma = metrics["energy"]
        alpha = gamma / (metrics["curvature"] - beta * gamma / alpha)
        teams = state.withColumns(
            {
                "direction": col("scaled") + beta * col("direction"),
                "image": col("product") + beta * col("image"),
            }
        ).withColumns(
            {
                "edge": col("edge") + alpha * col("direction"),
                "residual": col("residual") - alpha * col("image"),
            }
        )
    raise ArithmeticError("Team ratings did not converge.")


def _with_matrix_vector_product(teams: DataFrame, matchups: DataFrame) -> DataFrame:
    """Add the Jacobi-preconditioned residual ``scaled`` and its matrix-vector ``product``."""
    teams = teams.withColumn("scaled", expr(f"residual / (games + {PRIOR_GAMES})"))
    opponents = teams.selectExpr("team_id AS opponent_id", "scaled")
    # Use a sort-merge join: a broadcast would collect one side on the driver in every iteration.
    opponent_terms = lookup_join(
        matchups, opponents.hint("merge"), ["opponent_id"], "inner"
    )
    return sum_by_key(
        ["team_id"],
        teams.withColumn("product", col("residual")),
        opponent_terms.selectExpr("team_id", "-games * scaled AS product"),
    )
