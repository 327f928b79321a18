"""Pass networks: PageRank of the players within each team, computed by power iteration.

Each iteration distributes 85 percent of a player's score to their receivers, weighted by pass
count. The remainder, plus the full score of dangling nodes (players with no outgoing passes), is
the teleport term, which is distributed uniformly across the team.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr

from pitchlake.extract.documents import current_events
from pitchlake.operators.keyed import sum_by_key, lookup_join
from pitchlake.workspace import release_staged, stage, stage_with_metrics

DAMPING = 0.85

_PLAYER_KEY = ["team_id", "player_id"]
_STEPS_PER_WRITE = 12
# Approximate relative error at which a team has converged. The error shrinks by at least the
# contraction factor between writes, so the latest change in scores bounds the remaining error.
_TOLERANCE = 5e-10
_CONTRACTION = DAMPING**_STEPS_PER_WRITE
_CONVERGENCE_THRESHOLD = _TOLERANCE * (1 - _CONTRACTION) / _CONTRACTION


def build_pass_edges(objects: DataFrame) -> DataFrame:
    """Count completed ``passes`` per team, passer and receiver."""
    is_completed_pass = """event.type = 'Pass' AND event.successful AND event.teamId IS NOT NULL
                   AND event.playerId != event.receiverId"""
    return (
        current_events(
            objects,
            *_PLAYER_KEY,
            "receiver_id",
            "type",
            "successful",
            where=is_completed_pass,
        )
        .groupBy(*_PLAYER_KEY, "receiver_id")
        .agg(count("*").alias("passes"))
    )


def compute_pagerank(edges: DataFrame) -> DataFrame:
    """Compute each player's PageRank from the output of `build_pass_edges`.

    Teams of any size are solved together, distributed across tasks. Each Spark action runs several
    iterations, and a team is excluded from further iterations once it converges.
    """
    edges = stage(edges)
    players = stage(
        sum_by_key(
            _PLAYER_KEY,
            edges.selectExpr(*_PLAYER_KEY, "passes AS made"),
            edges.selectExpr(
                "team_id", "receiver_id AS player_id", "passes AS received"
            ),
        ).selectExpr("*", "1D AS score", "0D AS before")
    )
    results = []
    while True:
        ranks, unconverged = stage_with_metrics(
            _with_team_totals(players), rows=count_if(~col("done"))
        )
        release_staged(players)
        results.append(ranks.filter("done"))
        if not unconverged["rows"]:
            break
        players = stage(_steps(ranks.filter("NOT done"), edges))
    release_staged(edges)
    return reduce(DataFrame.union, results).selectExpr(
        *_PLAYER_KEY, "made", "received", "score / total AS centrality"
    )


def _with_team_totals(players: DataFrame) -> DataFrame:
    team_stats = players.groupBy("team_id").agg(
        expr("sum(score) AS total"),
        expr(f"avg(score * if(made > 0, 1 - {DAMPING}D, 1)) AS even_share"),
        expr(f"max(abs(1 - before / score)) <= {_CONVERGENCE_THRESHOLD} AS done"),
    )
    return lookup_join(players, team_stats, ["team_id"])


def _steps(players: DataFrame, edges: DataFrame) -> DataFrame:
    """Run several iterations with a constant teleport term, which preserves the fixed point."""
    passers = players.select(*_PLAYER_KEY, "made")
    transitions = lookup_join(edges, passers, _PLAYER_KEY, "inner").selectExpr(
        *_PLAYER_KEY, "receiver_id", f"{DAMPING}D * passes / made AS share"
    )
    teleport = players.selectExpr(
        *_PLAYER_KEY, "made", "received", "even_share AS score", "score AS before"
    )
    for _ in range(_STEPS_PER_WRITE):
        contribs = lookup_join(
            transitions, players.select(*_PLAYER_KEY, "score"), _PLAYER_KEY, "inner"
        ).selectExpr("team_id", "receiver_id AS player_id", "share * score AS score")
        players = sum_by_key(_PLAYER_KEY, teleport, contribs)
    return players
