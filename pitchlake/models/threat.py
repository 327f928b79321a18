"""Expected threat (xT): the probability that play from a pitch cell ends in a goal."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, expr

from pitchlake.extract.documents import SHOT_TYPES, current_events
from pitchlake.sources.tables import create_small_table, write_table

CELLS_X, CELLS_Y = 12, 8
NUM_CELLS = CELLS_X * CELLS_Y
GRID_SCHEMA = "cell_x int, cell_y int, actions bigint, goals bigint, threat double"


def actions(objects: DataFrame) -> DataFrame:
    """Return in-bounds shots and passes with their ``cell``; completed passes have ``end_cell``."""

    def in_bounds_expr(x: str, y: str) -> str:
        return f"{x} BETWEEN 0 AND 100 AND {y} BETWEEN 0 AND 100"

    def cell_index_expr(x: str, y: str) -> str:
        return f"""int(least(floor({CELLS_X} * {x} / 100), {CELLS_X - 1}) * {CELLS_Y}
                     + least(floor({CELLS_Y} * {y} / 100), {CELLS_Y - 1}))"""

    return (
        current_events(
            objects, "player_id", "type", "successful", "x", "y", "end_x", "end_y"
        )
        .filter(in_bounds_expr("x", "y"))
        .filter(
            f"type IN {SHOT_TYPES} OR (type = 'Pass' AND {in_bounds_expr('end_x', 'end_y')})"
        )
        .selectExpr(
            "match_id",
            "event_pos",
            "player_id",
            "type = 'Goal' AS is_goal",
            f"{cell_index_expr('x', 'y')} AS cell",
            f"if(type = 'Pass' AND successful, {cell_index_expr('end_x', 'end_y')}, NULL) AS end_cell",
        )
    )


def fit_grid(actions_df: DataFrame, path: str) -> DataFrame:
    """Fit the threat of every cell from `actions`, write the grid to ``path`` and return it.

    Spark aggregates the actions to counts per cell pair, at most 96 x 97 rows for any input. The
    resulting linear system is solved directly on the driver.
    """
    counts = actions_df.groupBy("cell", "end_cell").agg(count("*"), count_if("is_goal"))
    totals = np.zeros(NUM_CELLS)
    goals = np.zeros(NUM_CELLS)
    transitions = np.zeros((NUM_CELLS, NUM_CELLS))
    for cell, end_cell, action_count, goal_count in counts.collect():
        totals[cell] += action_count
        goals[cell] += goal_count
        if end_cell is not None:
            transitions[cell, end_cell] = action_count
    threat = _solve_expected_threat(totals, goals, transitions)
    grid = [
        {
            "cell_x": cell // CELLS_Y,
            "cell_y": cell % CELLS_Y,
            "actions": int(totals[cell]),
            "goals": int(goals[cell]),
            "threat": threat[cell],
        }
        for cell in range(NUM_CELLS)
    ]
    return write_table(
        create_small_table(actions_df.sparkSession, grid, GRID_SCHEMA), path
    )


def load_grid(spark: SparkSession, path: str) -> list[float]:
    """Load the saved threat values, indexed by cell."""
    cells = spark.read.schema(GRID_SCHEMA).parquet(path).take(NUM_CELLS + 1)
    if len(cells) != NUM_CELLS:
        raise ValueError(f"{path} does not hold a grid of {NUM_CELLS} cells.")
    return [cell.threat for cell in sorted(cells)]


def value_passes(actions_df: DataFrame, grid: list[float]) -> DataFrame:
    """Return completed passes with their ``value``: end cell threat minus start cell threat."""
    threat = f"array({', '.join(f'{value!r}D' for value in grid)})"
    return actions_df.filter("end_cell IS NOT NULL").selectExpr(
        "match_id",
        "event_pos",
        "player_id",
        f"{threat}[end_cell] - {threat}[cell] AS value",
    )


def aggregate_threat_by_player(passes: DataFrame) -> DataFrame:
    """Return each player's pass count and total threat gained and lost."""
    return (
        passes.filter("player_id IS NOT NULL")
        .groupBy("player_id")
        .agg(
            expr("count(*) AS passes"),
            expr("sum(greatest(0D, value)) AS threat_gained"),
            expr("sum(greatest(0D, -value)) AS threat_lost"),
        )
    )


def _solve_expected_threat(
    totals: np.ndarray, goals: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the minimal non-negative solution of ``totals * threat = goals + transitions @ threat``.

    Cells from which no goal is reachable have zero threat. Excluding them keeps the system
    nonsingular even when passes form closed cycles.
    """
    reaches_goal = goals > 0
    for _ in range(NUM_CELLS):
        reaches_goal = reaches_goal | (transitions[:, reaches_goal].sum(axis=1) > 0)
    threat = np.zeros(NUM_CELLS)
    threat[reaches_goal] = np.linalg.solve(
        np.diag(totals[reaches_goal]) - transitions[np.ix_(reaches_goal, reaches_goal)],
        goals[reaches_goal],
    )
    return threat.clip(0, 1)
