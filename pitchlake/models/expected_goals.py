"""Expected goals (xG): logistic regression of goal probability on shot location and qualifiers."""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    exp,
    explode,
    expr,
    lit,
    zeroifnull,
)

from pitchlake.extract.documents import SHOT_TYPES, current_events
from pitchlake.operators.keyed import lookup_join
from pitchlake.sources.tables import create_small_table, write_table
from pitchlake.workspace import observe

logger = logging.getLogger(__name__)

# Pitch and goal dimensions, in metres.
PITCH_LENGTH = 105
PITCH_WIDTH = 68
GOAL_WIDTH = 7.32

# Precision of the Gaussian prior (L2 penalty), which regularises the weights on small samples.
_PRIOR_PRECISION = 2.0
# Predicted probabilities stay at least this far from 0 and 1.
_EPSILON = 1e-6
# Round weights to this many decimals so results do not depend on floating-point summation order.
_DECIMALS = 7

_WEIGHTS_SCHEMA = "name string, is_qualifier boolean, weight double"


@dataclass(frozen=True)
class GoalModel:
    """An xG model with ``weights`` for the intercept, distance, angle and training qualifiers."""

    weights: DataFrame

    @classmethod
    def fit(cls, train_df: DataFrame) -> GoalModel:
        """Fit on the output of `shots` with distributed logistic regression over sparse vectors."""
        n_shots, n_goals = train_df.agg(count("*"), count_if("is_goal")).first()
        if n_goals in (0, n_shots):
            weights = [
                (
                    "intercept",
                    False,
                    math.log((n_goals + 0.5) / (n_shots - n_goals + 0.5)),
                )
            ]
        else:
            weights = _fit_logistic_regression(train_df, _PRIOR_PRECISION / n_shots)
        rows = [
            {
                "name": name,
                "is_qualifier": is_qualifier,
                "weight": round(weight, _DECIMALS),
            }
            for name, is_qualifier, weight in weights
        ]
        return cls(create_small_table(train_df.sparkSession, rows, _WEIGHTS_SCHEMA))

    def save(self, path: str) -> GoalModel:
        """Write the weights to ``path`` and return a model backed by the saved table."""
        return GoalModel(write_table(self.weights, path))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> GoalModel:
        """Load a model written by `save`."""
        return cls(spark.read.schema(_WEIGHTS_SCHEMA).parquet(path))

    def score(self, shots_df: DataFrame) -> DataFrame:
        """Add ``xg`` to the output of `shots`, scanning it twice. Unseen qualifiers are ignored."""
        exploded = (
            shots_df.select("qualifiers")
            .distinct()
            .withColumn("name", explode("qualifiers"))
        )
        weight_sums = (
            lookup_join(
                exploded, self.weights.filter("is_qualifier"), ["name"], "inner"
            )
            .groupBy("qualifiers")
            .agg(expr(f"double(sum(weight::decimal(18, {_DECIMALS}))) AS _qualified"))
        )
        features = {"intercept": lit(1), **_geometry_features()}
        log_odds = zeroifnull("_qualified")
        for name, _, weight in sorted(
            self.weights.filter("NOT is_qualifier").collect()
        ):
            log_odds += weight * features[name]
        probability = _EPSILON + (1 - 2 * _EPSILON) / (1 + exp(-log_odds))
        return (
            lookup_join(shots_df, weight_sums, ["qualifiers"])
            .withColumn("xg", probability)
            .drop("_qualified")
        )


def shots(objects: DataFrame) -> DataFrame:
    """Extract shots with non-null coordinates from the current documents."""
    is_shot = (
        f"event.type IN {SHOT_TYPES} AND event.x IS NOT NULL AND event.y IS NOT NULL"
    )
    events = current_events(
        objects, "team_id", "type", "x", "y", "qualifiers", where=is_shot
    )
    return events.selectExpr(
        "* EXCEPT (type, qualifiers)",
        "type = 'Goal' AS is_goal",
        "array_distinct(array_compact(coalesce(qualifiers.name, array()))) AS qualifiers",
    )


def train_with_holdout(shots_df: DataFrame, location: str, folds: int = 5) -> DataFrame:
    """Fit on the training matches, score all shots, and report log loss on the held-out matches.

    Matches whose id is divisible by ``folds`` are held out. The ``model``, ``shots`` and
    ``evaluation`` tables are written under ``location``.
    """
    spark = shots_df.sparkSession
    split_df = shots_df.withColumn("is_test", col("match_id") % folds == 0)
    model = GoalModel.fit(split_df.filter("NOT is_test")).save(f"{location}/model")
    scored_df, observation = observe(
        model.score(split_df),
        training_share=expr("avg(if(is_test, NULL, double(is_goal)))"),
        test_share=expr("avg(if(is_test, double(is_goal), NULL))"),
        test_shots=expr("count_if(is_test)"),
        test_loss=expr("avg(if(is_test, -ln(if(is_goal, xg, 1 - xg)), NULL))"),
    )
    saved_df = write_table(scored_df, f"{location}/shots")
    evaluation = {**observation.get, "baseline_loss": _baseline_loss(observation.get)}
    logger.info("expected goals held out: %s", evaluation)
    schema = "test_shots bigint, test_loss double, baseline_loss double"
    write_table(
        create_small_table(spark, [evaluation], schema), f"{location}/evaluation"
    )
    return saved_df


def score_with_saved_model(
    shots_df: DataFrame, model_path: str, path: str
) -> DataFrame:
    """Score shots with a saved model and write the results to a table at ``path``."""
    return write_table(
        GoalModel.load(shots_df.sparkSession, model_path).score(shots_df), path
    )


def team_totals(scored_df: DataFrame) -> DataFrame:
    """Aggregate shots, goals and expected goals per match and team."""
    return scored_df.groupBy("match_id", "team_id").agg(
        count("*").alias("shots"),
        count_if("is_goal").alias("goals"),
        F.sum("xg").alias("xg"),
    )


def _geometry_features() -> dict[str, Column]:
    """Return the distance to goal in tens of metres and the angle subtended by the goal mouth."""
    dx = f"((100 - least(greatest(x, 0), 100)) * {PITCH_LENGTH} / 100)"
    dy = f"((least(greatest(y, 0), 100) - 50) * {PITCH_WIDTH} / 100)"
    distance = f"hypot({dx}, {dy})"
    angle = f"atan2({GOAL_WIDTH} * {dx}, pow({distance}, 2) - pow({GOAL_WIDTH} / 2, 2))"
    return {"distance": expr(f"{distance} / 10"), "angle": expr(angle)}


def _fit_logistic_regression(
    train_df: DataFrame, reg_param: float
) -> list[tuple[str, bool, float]]:
    vectorizer = CountVectorizer(
        inputCol="qualifiers", outputCol="flags", vocabSize=2**31 - 1
    )
    vectorizer = vectorizer.fit(train_df)
    geometry = _geometry_features()
    features_df = VectorAssembler(
        inputCols=[*geometry, "flags"], outputCol="features"
    ).transform(
        vectorizer.transform(train_df).withColumns(
            {**geometry, "label": expr("double(is_goal)")}
        )
    )
    model = LogisticRegression(regParam=reg_param, standardization=False, tol=1e-9).fit(
        features_df
    )
    names = [*geometry, *vectorizer.vocabulary]
    return [("intercept", False, model.intercept)] + [
        (name, index >= len(geometry), weight)
        for index, (name, weight) in enumerate(
            zip(names, model.coefficients.toArray().tolist())
        )
    ]


def _baseline_loss(metrics: dict) -> float | None:
    """Return the held-out log loss of predicting the training goal rate for every shot."""
    train_rate = metrics["training_share"]
    test_rate = metrics["test_share"]
    if test_rate is None or train_rate in (None, 0, 1):
        return None
    return -(
        test_rate * math.log(train_rate) + (1 - test_rate) * math.log(1 - train_rate)
    )
