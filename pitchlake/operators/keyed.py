"""Aggregations and joins by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from pitchlake.workspace import stage


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_cols: Sequence[str], **aggs: Column
) -> DataFrame:
    """Return the latest record per key, ordered by ``version_cols``, plus any extra ``aggs``.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_winner")
    agg_cols = [agg.alias(name) for name, agg in aggs.items()]
    return rows.groupBy(*keys).agg(latest, *agg_cols).select(*keys, "_winner.*", *aggs)


def sum_by_key(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum every non-key column per key across ``dfs``, using 0 where a key has no values.

    One union and one aggregation replace a chain of outer joins. Null keys are included.
    """
    unioned = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
    sums = (
        f"zeroifnull(sum(`{name}`)) AS `{name}`" for name in unioned.drop(*keys).columns
    )
    return unioned.groupBy(*keys).agg(*map(expr, sums))


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join on shared column names, in a form eligible for Spark's skew join optimization.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle
    and no downstream operator relies on the join's partitioning. An ordinary join adjacent to an
    aggregation on the same key violates both conditions. Null-safe equality partitions by different
    expressions, so it meets them. A side that is small at runtime is still broadcast.
    """
    right_keys = {key: f"_other_{key}" for key in on}
    conditions = [f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()]
    if not nulls_match:
        conditions += [
            f"`{right_key}` IS NOT NULL" for right_key in right_keys.values()
        ]
    joined = rows.join(
        table.withColumnsRenamed(right_keys), expr(" AND ".join(conditions)), how
    )
    return joined.drop(*right_keys.values())


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], rows_per_bucket: int = 128
) -> DataFrame:
    """Run a salted inner equi-join for many-to-many keys. ``left`` is read twice.

    Spark detects skew from input size, so it misses a key with modest input and a huge output.
    Such a key's left rows are hashed into salt buckets of about ``rows_per_bucket`` rows, and its
    right rows are replicated to each bucket.
    """
    hot_keys = stage(
        left.groupBy(*on)
        .agg(ceil(count("*") / rows_per_bucket).alias("_pieces"))
        .filter("_pieces > 1")
    )
    num_buckets = coalesce("_pieces", lit(1))
    salted_left = lookup_join(left, hot_keys, on).withColumn(
        "_salt", pmod(xxhash64(*left.columns), num_buckets)
    )
    replicated_right = lookup_join(right, hot_keys, on).withColumn(
        "_salt", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_left.join(replicated_right, [*on, "_salt"]).drop("_salt", "_pieces")


def only_in(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key exists in ``other`` (left semi join)."""
    return lookup_join(rows, other.select(*on).distinct(), on, "left_semi")


def not_in(rows: DataFrame, other: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return rows whose key is absent from ``other`` (left anti join), preserving duplicates."""
    return lookup_join(rows, other.select(*on).distinct(), on, "left_anti")


def flag_presence(
    rows: DataFrame, other: DataFrame, on: Sequence[str], output_col: str
) -> DataFrame:
    """Add a boolean ``output_col`` indicating whether the row's key exists in ``other``."""
    existing_keys = other.select(*on).distinct().withColumn(output_col, lit(True))
    return lookup_join(rows, existing_keys, on).withColumn(
        output_col, isnotnull(output_col)
    )
