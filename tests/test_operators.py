"""Test the generic operators against plain window functions and joins on skewed data."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    desc,
    expr,
    lag,
    lit,
    rank,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from pitchlake.operators.keyed import lookup_join, not_in, salted_join
from pitchlake.operators.ordered import with_running_totals, with_previous, with_rank
from tests.support import assert_same_rows, physical_plan, settings


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame with AQE coalescing disabled so the hot key spans several tasks."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(3000).selectExpr(
            "id",
            "if(id % 3 = 0, string(id % 40), NULL) AS team",
            "hash(id) AS place",
            "nullif(id % 5, 0) AS goals",
        )


def test_running_totals_match_window_aggregates(skewed):
    amount = zeroifnull("goals")
    totals_df = with_running_totals(
        skewed, ["team"], ["place", "id"], n=lit(1), scored=amount
    )
    window = Window.partitionBy("team")
    ordered_window = window.orderBy("place", "id")
    expected = skewed.select(
        "id",
        row_number().over(ordered_window),
        F.sum(amount).over(ordered_window),
        count("*").over(window),
    )
    assert_same_rows(totals_df.select("id", "n", "scored", "n_total"), expected)
    partitions_df = (
        totals_df.filter("team IS NULL AND n > 0")
        .select(spark_partition_id())
        .distinct()
    )
    assert partitions_df.count() > 1


def test_previous_value_matches_window_lag(skewed):
    order_cols = ["place", "id"]
    expected = skewed.select(
        "id", lag("goals").over(Window.partitionBy("team").orderBy(order_cols))
    )
    lagged_df = with_previous(skewed, ["team"], order_cols, "goals", "before")
    assert_same_rows(lagged_df.select("id", "before"), expected)


def test_rank_matches_window_rank(skewed):
    expected_rank = rank().over(Window.partitionBy("team").orderBy(desc("goals")))
    ranked_df = with_rank(skewed, ["team"], ["goals"], "rank")
    assert_same_rows(ranked_df.select("id", "rank"), skewed.select("id", expected_rank))


def test_null_safe_join_is_opt_in(skewed):
    teams_df = skewed.select("team").distinct()
    assert lookup_join(skewed, teams_df, ["team"], "inner").count() == 1000
    assert (
        lookup_join(skewed, teams_df, ["team"], "inner", nulls_match=True).count()
        == 3000
    )
    assert not_in(skewed, teams_df, ["team"]).count() == 2000


def test_salted_join_distributes_hot_key_and_matches_plain_join(spark, skewed):
    left_df = skewed.selectExpr("id", "if(id < 2900, 0, id) AS key")
    right_df = spark.range(40).selectExpr(
        "id AS other", "if(id < 10, 0, 2980 + id) AS key"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = salted_join(left_df, right_df, ["key"])
        assert_same_rows(joined_df, left_df.join(right_df, "key"))
        assert (
            joined_df.filter("key = 0").select(spark_partition_id()).distinct().count()
            > 1
        )


def test_lookup_join_allows_aqe_skew_split_unlike_plain_join(spark):
    small_thresholds = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    df = spark.range(0, 100_000, 1, 8).selectExpr("id", "if(id % 20 = 0, id, 0) AS key")
    counts_df = df.groupBy("key").count()
    skew_optimized = []
    with settings(spark, small_thresholds):
        for joined_df in (
            lookup_join(df, counts_df, ["key"]),
            df.join(counts_df, "key", "left"),
        ):
            totals_df = joined_df.groupBy("key").agg(expr("sum(id * count)"))
            totals_df.collect()
            skew_optimized.append("skew=true" in physical_plan(totals_df))
    assert skew_optimized == [True, False]
