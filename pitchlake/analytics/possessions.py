"""Sessionize match events into possessions: consecutive events in which one team has the ball."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, lead, row_number, when

from pitchlake.extract.documents import SHOT_TYPES, current_events


def build_possessions(objects: DataFrame) -> DataFrame:
    """Return each match's sequentially numbered possessions with their start and outcome.

    Events are deduplicated by id, keeping the first, and dropped if they have no time or team. A
    possession ends with a shot, before the opponent's next event, or at the end of the match. Each
    window is limited to one document's events and reuses the shuffle from document deduplication.
    """
    dedup_window = Window.partitionBy("match_id", "event_id").orderBy("event_pos")
    match_window = Window.partitionBy("match_id").orderBy("time", "event_pos")
    same_possession = (lag("team_id").over(match_window) == col("team_id")) & ~lag(
        "is_shot"
    ).over(match_window)
    events = (
        current_events(objects, "event_id", "minute", "second", "team_id", "type", "x")
        .withColumn("copy", row_number().over(dedup_window))
        .filter("event_id IS NULL OR copy = 1")
        .dropna(subset=["minute", "second", "team_id"])
        .withColumn("time", expr("60L * minute + second"))
        .withColumn("is_shot", col("type").isin(*SHOT_TYPES).eqNullSafe(True))
        .withColumn("begins", when(same_possession, 0).otherwise(1))
        .withColumn("is_last", lead("event_pos").over(match_window).isNull())
        .withColumn("possession", F.sum("begins").over(match_window))
    )
    agg_exprs = [
        "min(time) AS start_second",
        "max(time) AS end_second",
        "count(*) AS events",
        "count_if(type = 'Pass') AS passes",
        "min_by(x, struct(time, event_pos)) AS start_x",
        """CASE WHEN any(type = 'Goal') THEN 'goal' WHEN any(is_shot) THEN 'shot'
                WHEN any(is_last) THEN 'end' ELSE 'lost' END AS ending""",
    ]
    return events.groupBy("match_id", "possession", "team_id").agg(
        *map(expr, agg_exprs)
    )
