"""Spark session configuration and helpers tuned for this library's jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

# These settings affect only performance, never results.
RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Pages and documents can reach hundreds of kilobytes, so use smaller batches than the default.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2048",
    # Text compresses about 10x, so even a small file or shuffle is worth splitting across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # AQE resends the full plan description to its listeners after every stage.
    "spark.sql.ui.explainMode": "simple",
    # A run compiles several hundred small classes, which retries and micro-batches reuse.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the value from spark-submit."""
    builder = SparkSession.builder.appName("pitchlake")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count for shuffles that AQE must not coalesce.

    Uses ``spark.sql.shuffle.partitions`` if explicitly set, otherwise the default parallelism.
    """
    configured = spark.conf.get("spark.sql.shuffle.partitions", None)
    return int(configured or spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets one action use the cores that another leaves idle while committing its files.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the user has already set it."""
    if spark.conf.get(setting, None):
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap partition discovery at two tasks per core instead of one per directory."""
    max_tasks = 2 * spark.sparkContext.defaultParallelism
    return preferring(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", max_tasks
    )


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark runs in local mode, with all tasks in the driver process."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
