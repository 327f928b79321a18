"""Running totals, lags and ranks within groups of any size.

A standard window sorts each group in a single task. These operators first range-partition by
(group, order), so a large group spans many partitions. Windows then run within each slice (one
group's rows in one partition), and one summary row per slice propagates state from earlier slices.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lag,
    max_by,
    spark_partition_id,
    struct,
    zeroifnull,
)

from pitchlake.operators.keyed import lookup_join
from pitchlake.workspace import stage


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    """Compute each measure's cumulative sum along ``order_by``, which must be unique per group.

    Adds ``NAME``, the sum up to and including the row, and ``NAME_total``, the sum over the
    group. A measure of ``lit(1)`` gives row numbers starting at 1.
    """
    partitioned = _range_partition(rows.withColumns(measures), keys, order_by)
    slice_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = _cross_partition_window(keys).rowsBetween(
        Window.unboundedPreceding, -1
    )
    group_window = _cross_partition_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        partitioned.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            "_slice",
            struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in measures)
            ).alias("_before"),
            *(
                F.sum(name).over(group_window).alias(f"{name}_total")
                for name in measures
            ),
        )
    )
    running_totals = {
        name: F.sum(name).over(slice_window) + zeroifnull(f"_before.{name}")
        for name in measures
    }
    return (
        partitioned.join(offsets, "_slice")
        .withColumns(running_totals)
        .drop("_slice", "_before")
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    input_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: ``input_col`` lagged by one row, null for each group's first row."""
    partitioned = _range_partition(rows, keys, order_by)
    value_struct = struct(input_col)
    boundary_values = (
        partitioned.groupBy("_slice")
        .agg(max_by(value_struct, struct(*order_by)).alias("_last"))
        .select(
            "_slice", lag("_last").over(_cross_partition_window(keys)).alias("_before")
        )
    )
    slice_window = Window.partitionBy("_slice").orderBy(*order_by)
    previous = coalesce(lag(value_struct).over(slice_window), "_before")[input_col]
    return (
        partitioned.join(boundary_values, "_slice")
        .withColumn(output_col, previous)
        .drop("_slice", "_before")
    )


def with_rank(
    rows: DataFrame, keys: Sequence[str], scores: Sequence[str], output_col: str
) -> DataFrame:
    """Add ``output_col``: the rank within the group by descending scores, with gaps after ties.

    Ranks are computed on a histogram of the scores, so tied rows collapse into a single row.
    """
    rows = stage(rows)
    histogram = rows.groupBy(*keys, *scores).count()
    ranks = with_running_totals(
        histogram, keys, [desc(score) for score in scores], _reached=col("count")
    ).select(*keys, *scores, expr("_reached - count + 1").alias(output_col))
    return lookup_join(rows, ranks, [*keys, *scores], nulls_match=True)


def _range_partition(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition the rows and add a ``_slice`` id.

    Range bounds are sampled, so the result is staged to give all consumers the same partitioning.
    """
    slice_id = struct(*keys, spark_partition_id().alias("_number"))
    return stage(
        rows.repartitionByRange(*keys, *order_by).withColumn("_slice", slice_id)
    )


def _cross_partition_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*(f"_slice.{key}" for key in keys)).orderBy(
        "_slice._number"
    )
