"""Predict home win, draw and away win probabilities from the teams' rating difference."""

from __future__ import annotations

import logging
import math
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    exp,
    expr,
    isnotnull,
    lit,
    tanh,
    zeroifnull,
)

from pitchlake.models.ratings import AVERAGE_RATING, PRIOR_GAMES, solve_ratings
from pitchlake.operators.keyed import lookup_join
from pitchlake.sources.fixtures import latest_fixtures
from pitchlake.sources.tables import create_small_table, write_table
from pitchlake.workspace import stage, transient

logger = logging.getLogger(__name__)

OUTCOMES = ("home", "draw", "away")
# Cap goal margins, since larger wins carry no extra information about team strength.
_MAX_GOAL_MARGIN = 5
_RATING_TOLERANCE = 1e-4
# Bound the absolute log odds so that no probability rounds to 0 or 1.
_MAX_LOG_ODDS = 15


class OutcomeModel(NamedTuple):
    """Team ``ratings`` and per-outcome ``weights`` that map a rating difference to log odds."""

    ratings: DataFrame
    weights: DataFrame

    @classmethod
    def fit(cls, results: DataFrame, path: str) -> OutcomeModel:
        """Fit on finished matches from `fixtures_to_forecast`; write both tables under ``path``."""
        unpivot_expr = """stack(2, home_team_id, away_team_id, margin, away_team_id, home_team_id, -margin)
                   AS (team_id, opponent_id, margin)"""
        ratings = solve_ratings(results.selectExpr(unpivot_expr), _RATING_TOLERANCE)
        ratings = write_table(ratings, f"{path}/ratings")
        # In-sample ratings would make the model overconfident on new games. Apply a leave-one-out
        # correction to each game's rating difference, using its approximate leverage.
        leverage = " + ".join(
            f"1 / ({side}_games + {PRIOR_GAMES - 1})" for side in ("home", "away")
        )
        adjusted_diff = f"gap + ({leverage}) * (gap - margin) AS gap"
        weights = _fit_logistic_regression(
            stage(
                _with_rating_diff(results, ratings).selectExpr("outcome", adjusted_diff)
            )
        )
        return cls(ratings, write_table(weights, f"{path}/weights"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> OutcomeModel:
        """Load a model saved by `fit`."""
        return cls(*(spark.read.parquet(f"{path}/{name}") for name in cls._fields))

    def predict(self, fixtures: DataFrame) -> DataFrame:
        """Add ``p_home``, ``p_draw`` and ``p_away``. Unseen teams get the average rating."""
        odds = {
            outcome: exp(
                _MAX_LOG_ODDS * tanh((intercept + slope * col("gap")) / _MAX_LOG_ODDS)
            )
            for outcome, intercept, slope in self.weights.collect()
        }
        probs = (odds[name] / sum(odds.values()) for name in OUTCOMES)
        prob_cols = (prob.alias(f"p_{name}") for name, prob in zip(OUTCOMES, probs))
        return _with_rating_diff(fixtures, self.ratings).select(
            *fixtures.columns, *prob_cols
        )


def fixtures_to_forecast(monthly_matches: DataFrame) -> DataFrame:
    """Return scheduled matches, and finished matches with their ``outcome`` and goal ``margin``."""
    columns = ("status", "home_team_id", "away_team_id", "home_score", "away_score")
    return (
        latest_fixtures(monthly_matches, *columns)
        .selectExpr(
            "*",
            "if(status = 'finished', bigint(home_score) - away_score, NULL) AS lead",
        )
        .filter(
            "home_team_id != away_team_id AND (lead IS NOT NULL OR status = 'scheduled')"
        )
        .selectExpr(
            "match_id",
            "home_team_id",
            "away_team_id",
            "CASE sign(lead) WHEN 1 THEN 'home' WHEN 0 THEN 'draw' WHEN -1 THEN 'away' END outcome",
            f"bigint(sign(lead)) * least(abs(lead), {_MAX_GOAL_MARGIN}) AS margin",
        )
    )


def train_with_holdout(
    monthly_matches: DataFrame, location: str, folds: int = 5
) -> DataFrame:
    """Fit on the training set, forecast all matches, and report the loss on the holdout set.

    Results whose id is divisible by ``folds`` are held out. Writes ``model``, ``forecasts`` and
    ``evaluation`` under ``location``.
    """
    spark = monthly_matches.sparkSession
    is_test = isnotnull("outcome") & (col("match_id") % folds == 0)
    with transient(spark):
        fixtures = stage(
            fixtures_to_forecast(monthly_matches).withColumn("is_test", is_test)
        )
        train_df = fixtures.filter("outcome IS NOT NULL AND NOT is_test")
        model = OutcomeModel.fit(train_df, f"{location}/model")
        forecasts = write_table(model.predict(fixtures), f"{location}/forecasts")
    evaluation = _evaluate(forecasts)
    logger.info("match outcomes held out: %s", evaluation)
    schema = "test_matches bigint, test_loss double, baseline_loss double"
    write_table(
        create_small_table(spark, [evaluation], schema), f"{location}/evaluation"
    )
    return forecasts


def _with_rating_diff(fixtures: DataFrame, ratings: DataFrame) -> DataFrame:
    for side in ("home", "away"):
        side_ratings = ratings.selectExpr(
            f"team_id AS {side}_team_id",
            f"games AS {side}_games",
            f"rating - {AVERAGE_RATING} AS {side}_edge",
        )
        fixtures = lookup_join(fixtures, side_ratings, [f"{side}_team_id"])
    return fixtures.withColumn("gap", zeroifnull("home_edge") - zeroifnull("away_edge"))


def _fit_logistic_regression(train_df: DataFrame) -> DataFrame:
    """Fit an intercept and slope for each outcome.

    One pseudo-observation per outcome in each direction prevents degenerate probabilities.
    """
    spark = train_df.sparkSession
    prior = [
        {"outcome": outcome, "gap": diff}
        for outcome in OUTCOMES
        for diff in (-1.0, 1.0)
    ]
    model = LogisticRegression(family="multinomial").fit(
        train_df.union(
            create_small_table(spark, prior, "outcome string, gap double")
        ).select(
            (array_position(lit(list(OUTCOMES)), col("outcome")) - 1).alias("label"),
            array_to_vector(array("gap")).alias("features"),
        )
    )
    coefficients = zip(
        OUTCOMES, model.interceptVector, model.coefficientMatrix.toArray()[:, 0]
    )
    rows = [
        dict(zip(("outcome", "intercept", "slope"), values)) for values in coefficients
    ]
    return create_small_table(
        spark, rows, "outcome string, intercept double, slope double"
    )


def _evaluate(forecasts: DataFrame) -> dict:
    """Compute holdout log loss for the model and a baseline of training class frequencies."""
    outcome_prob = (
        "CASE outcome WHEN 'home' THEN p_home WHEN 'draw' THEN p_draw ELSE p_away END"
    )
    outcome_stats = (
        forecasts.filter("outcome IS NOT NULL")
        .groupBy("outcome")
        .agg(
            expr("greatest(count_if(NOT is_test), 0.5D) AS trained"),
            expr("count_if(is_test) AS tested"),
            expr(f"sum(if(is_test, -ln({outcome_prob}), 0)) AS loss"),
        )
        .collect()
    )
    n_train, n_test, loss = (sum(row[i] for row in outcome_stats) for i in (1, 2, 3))
    baseline = sum(
        row.tested * math.log(n_train / row.trained) for row in outcome_stats
    )
    losses = (
        {"test_loss": loss / n_test, "baseline_loss": baseline / n_test}
        if n_test
        else {}
    )
    return {"test_matches": n_test, **losses}
