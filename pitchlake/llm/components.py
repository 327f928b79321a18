"""Connected components for graphs of any size and degree, using aggregations and joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from pitchlake.llm.frames import materialize_and_count
from pitchlake.operators.keyed import lookup_join
from pitchlake.workspace import release_staged


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for every non-root node in the edge list ``(one, other)``.

    The root is the smallest node in its component. Edges point from the larger node to the smaller.
    Each iteration reconnects a node's other neighbours to its minimum neighbour, then applies
    pointer jumping, until every component is a star graph. The edge count never grows, and long
    paths halve per iteration. Minima are computed by aggregation, so high-degree nodes do not cause
    skewed tasks.
    """
    edges_df = pairs_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    edges_df = edges_df.filter("node != root")
    num_changed = 1
    while num_changed:
        min_neighbour_df = edges_df.groupBy("node").agg(F.min("root").alias("least"))
        reconnected_df = lookup_join(edges_df, min_neighbour_df, ["node"]).selectExpr(
            "if(root = least, node, root) AS node",
            "least AS root",
            "root != least AS changed",
        )
        compressed_df = (
            lookup_join(
                reconnected_df,
                min_neighbour_df.withColumnRenamed("node", "root"),
                ["root"],
            )
            .groupBy("node", coalesce("least", "root").alias("root"))
            .agg(expr("any(changed OR least IS NOT NULL) AS changed"))
        )
        previous_df, (edges_df, num_changed) = edges_df, materialize_and_count(
            compressed_df, "changed"
        )
        release_staged(previous_df)
    return edges_df.select("node", "root")
