"""Exact top-k inner product search over tables of any size.

Queries and data are hash-partitioned into blocks of bounded size. Each pair of blocks (a tile) is
processed by one task, which indexes both in cover trees (see `cover_tree`) and returns ``k`` rows
per query. The partial results are merged with a ranking window whose limit Spark applies before
the shuffle. Nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    isnan,
    lit,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from pitchlake.llm import arrays
from pitchlake.llm.cover_tree import CoverTree, DualTreeSearch
from pitchlake.llm.frames import map_batches
from pitchlake.session import get_shuffle_partitions


def quantise(vector: str, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or non-finite."""
    is_invalid = exists(
        vector, lambda x: x.isNull() | isnan(x) | (F.abs(x) == float("inf"))
    )
    return when(
        ~is_invalid, transform(vector, lambda x: floor(x.cast("double") * scale))
    )


def top_k(
    queries: DataFrame,
    data: DataFrame,
    k: int = 10,
    *,
    vec_id: str = "vec_id",
    vector: str = "vector",
    query_block: int = 2048,
    data_block: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` integer inner products as ``(query_id, rank, vec_id, score)``.

    Ties are broken by the smaller id. Rows with the query's own id are excluded. Rows with a null
    id, vector or component are dropped, and shorter vectors are zero-padded. Duplicate data rows
    are ranked individually. Duplicate queries are deduplicated, while queries with the same id but
    different vectors are ranked separately. Other columns are ignored. Scores that overflow 64 bits
    raise an error.
    """
    query_df, data_df = (
        _deduplicate_valid_vectors(df, vec_id, vector) for df in (queries, data)
    )
    num_query_blocks = max(1, -(-queries.count() // query_block))
    num_data_blocks = max(1, -(-data.count() // data_block))

    def assign_block(num_blocks: int) -> Column:
        return pmod(xxhash64("id", "vector"), lit(num_blocks))

    def explode_blocks(num_blocks: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(num_blocks - 1)))

    query_df = query_df.select(
        "*",
        assign_block(num_query_blocks).alias("across"),
        explode_blocks(num_data_blocks).alias("down"),
    )
    data_df = data_df.select(
        "*",
        explode_blocks(num_query_blocks).alias("across"),
        assign_block(num_data_blocks).alias("down"),
    )
    tiles = (
        query_df.withColumn("asking", xxhash64("vector"))
        .unionByName(data_df, allowMissingColumns=True)
        .selectExpr(
            f"across * {num_data_blocks} + down AS tile",
            "asking",
            "id",
            "vector",
            "copies",
        )
        .repartition(get_shuffle_partitions(data.sparkSession), "tile")
        .sortWithinPartitions("tile", "id")
    )
    candidates = map_batches(
        tiles,
        partial(_search, k),
        "query_id bigint, asking bigint, vec_id bigint, score bigint",
    )
    rank_window = Window.partitionBy("query_id", "asking").orderBy(
        desc("score"), "vec_id"
    )
    return candidates.select(
        "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


def _deduplicate_valid_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """Return distinct valid rows with a ``copies`` count, so that duplicates cannot skew a block."""
    return (
        df.select(
            col(vec_id).cast("bigint").alias("id"),
            col(vector).cast("array<bigint>").alias("vector"),
        )
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id", "vector")
        .agg(count("*").alias("copies"))
    )


def _search(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        for start, end in pairwise(arrays.group_offsets(batch["tile"])):
            tile = batch[start:end]
            is_query = pc.is_valid(tile["asking"]).to_numpy(zero_copy_only=False)
            if is_query.any() and not is_query.all():
                yield _search_tile(
                    tile, np.flatnonzero(is_query), np.flatnonzero(~is_query), k
                )


def _search_tile(
    tile: pa.RecordBatch, query_idx: np.ndarray, data_idx: np.ndarray, k: int
) -> dict:
    values, offsets = arrays.list_view(tile["vector"])
    lengths = np.diff(offsets)
    ids = tile["id"].to_numpy()
    vectors = np.zeros((len(tile), lengths.max()), np.int64)
    vectors[np.arange(lengths.max()) < lengths[:, None]] = values
    data_idx = np.repeat(data_idx, np.minimum(tile["copies"].to_numpy()[data_idx], k))
    search = DualTreeSearch(
        CoverTree(vectors[query_idx]),
        CoverTree(vectors[data_idx]),
        k,
        ids[query_idx],
        ids[data_idx],
    )
    has_match = search.best >= 0
    matched_query_idx = query_idx[np.nonzero(has_match)[0]]
    return {
        "query_id": ids[matched_query_idx],
        "asking": tile["asking"].take(matched_query_idx),
        "vec_id": ids[data_idx[search.best[has_match]]],
        "score": search.scores[has_match],
    }
