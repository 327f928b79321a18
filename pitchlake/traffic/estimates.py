"""Approximate traffic statistics from mergeable sketches, whose size doesn't grow with the log."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    min_by,
    percentile_approx,
    pmod,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
    xxhash64,
    zeroifnull,
)

from pitchlake.operators.keyed import sum_by_key
from pitchlake.schemas import BODY_KEY
from pitchlake.traffic.entries import (
    RESPONSE_RECEIVED,
    REQUEST_WILL_BE_SENT,
    is_response,
    may_contain_any,
    parse_entries,
    extract_responses,
    responses,
)
from pitchlake.workspace import stage_with_metrics

# 2^14 retained hashes: exact up to that many URLs, with a standard error of 0.8 percent beyond.
_DISTINCT_SKETCH_BITS = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Maximum number of frequent-URL sketches left after merging the per-task sketches.
_FREQUENCY_SKETCHES = 256


def distinct_urls(log: DataFrame) -> DataFrame:
    """Count responses and estimate distinct URLs per run, with a grand total under a null run ID.

    A theta sketch keeps the smallest hashes, so its estimate doesn't depend on row order.
    """
    hashed = extract_responses(log, "run_id", "url").withColumn("url", xxhash64("url"))
    sketch = theta_sketch_agg("url", _DISTINCT_SKETCH_BITS)
    totals = (
        hashed.distinct()
        .rollup("run_id")
        .agg(
            count("*").alias("responses"),
            theta_sketch_estimate(sketch).alias("distinct_urls"),
        )
    )
    # A rollup of empty input has no grand total row, so make sure one exists.
    return sum_by_key(
        ["run_id"], totals, log.sparkSession.sql("SELECT string(NULL) AS run_id")
    )


def estimate_wait_quantiles(log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 latency from first send to first response, per resource type."""
    entries = parse_entries(
        log.filter(may_contain_any(REQUEST_WILL_BE_SENT, RESPONSE_RECEIVED)),
        "request_id",
        "resource_type",
        "url",
    )
    request_pos = when(col("method") == REQUEST_WILL_BE_SENT, col("pos"))
    response_pos = when(is_response(), col("pos"))
    latencies = (
        entries.filter("request_id IS NOT NULL")
        .groupBy(*BODY_KEY)
        .agg(
            min_by("resource_type", response_pos).alias("resource_type"),
            (
                min_by("timestamp", response_pos) - min_by("timestamp", request_pos)
            ).alias("wait"),
        )
        .filter("wait >= 0")
    )
    quantiles = percentile_approx("wait", [0.5, 0.95, 0.99], _QUANTILE_ACCURACY)
    return (
        latencies.groupBy("resource_type")
        .agg(count("*").alias("requests"), quantiles.alias("at"))
        .selectExpr(
            "resource_type", "requests", "at[0] p50_ms", "at[1] p95_ms", "at[2] p99_ms"
        )
    )


def estimate_frequent_urls(
    log: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Return all URLs with at least ``share`` of responses, and none below ``share - tolerance``.

    Responses are split across a fixed number of frequent-items sketches, whose counts are then
    summed. A sketch with m counters overestimates by less than 3.5 / m of its input and omits only
    URLs below twice that. Sketches are sized to keep the error within half the tolerance in either
    direction, and the reporting threshold is ``share - tolerance / 2``.
    """
    if not 0 < tolerance < share <= 1:
        raise ValueError("Expected 0 < tolerance < share <= 1.")
    num_counters = math.ceil(3.5 / (tolerance / 4))
    sketches, metrics = stage_with_metrics(
        responses(log, "url")
        .groupBy(pmod(spark_partition_id(), lit(_FREQUENCY_SKETCHES)).alias("part"))
        .agg(
            expr("count(*) AS n"),
            expr(f"approx_top_k(url, {num_counters}, {num_counters}) AS top"),
        ),
        responses=zeroifnull(F.sum("n")),
    )
    return (
        sketches.selectExpr("inline(top) AS (url, estimate)")
        .groupBy("url")
        .agg(F.sum("estimate").alias("responses"))
        .filter(col("responses") >= metrics["responses"] * (share - tolerance / 2))
        .withColumn("total_responses", lit(metrics["responses"]).cast("bigint"))
    )
