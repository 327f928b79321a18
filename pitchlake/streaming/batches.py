"""Helpers for reading file streams and processing micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.inputs import Source, resolve_store
from pitchlake.sources.store import with_run_id_from_path
from pitchlake.sources.tables import table_path

# Limit input per core so that a backlog is processed in bounded micro-batches.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024


def arriving(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Stream existing and new files at ``path`` using the table's declared schema."""
    parent, _, name = path.rstrip("/").rpartition("/")
    # Spark only streams from directories and globs, so use a glob to support single files too.
    return spark.readStream.load(
        f"{parent or '.'}/{{{name}}}",
        file_format,
        TABLE_SCHEMAS[table],
        maxBytesPerTrigger=_BATCH_BYTES_PER_CORE
        * spark.sparkContext.defaultParallelism,
        # By default, Spark ignores files more than a week older than the newest file.
        maxFileAge="36500d",
        **options,
    )


def read_table_stream(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Stream a table from an input directory, or from a store's run partitions and log loads.

    A store's history is included. The stream is append-only, so overwriting a run emits its new
    rows without retracting the earlier ones.
    """
    store = resolve_store(spark, source, name)
    if store is None:
        return arriving(spark, table_path(source, name), name)
    # Spark only discovers partitions at stream startup, when the table may not have any yet.
    read_stream = partial(arriving, spark, table=name, recursiveFileLookup="true")
    if name == "network_log":
        stream_df = read_stream(f"{store.load_path('*')}/table=log")
    else:
        stream_df = with_run_id_from_path(
            read_stream(f"{store.path(name)}/*run_id=*"), name
        )
    if store.history is None:
        return stream_df
    history_store = resolve_store(spark, store.history, name)
    if history_store and history_store.location == store.location:
        return stream_df
    return stream_df.unionByName(read_table_stream(spark, store.history, name))


def start(
    stream_df: DataFrame,
    location: str,
    process_batch: Callable[[DataFrame, int], None],
    interval: str | None,
) -> StreamingQuery:
    """Run ``process_batch`` on each micro-batch, resuming from the checkpoint under ``location``.

    With a trigger ``interval`` such as '1 minute', the query runs indefinitely. Otherwise it
    processes all available data and stops.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", f"{location}/checkpoint")
        .trigger(**trigger)
        .start()
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache and materialise a batch for reuse, which also gives the join planner its size.

    Lost cache blocks are recomputed from the batch's source files.
    """
    try:
        batch.persist().write.format("noop").mode("append").save()
        yield batch
    finally:
        batch.unpersist()
