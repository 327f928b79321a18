"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

Lineage is cut by writing Parquet there. Such a table survives the loss of any executor, is read
column by column, and has a true size, which Spark checks before it broadcasts a join side.
"""

from __future__ import annotations

import atexit
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from contextvars import ContextVar
from functools import cache
from weakref import WeakKeyDictionary

from py4j.protocol import Py4JError
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pitchlake.session import is_local

_STAGED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPED_STAGING_PATHS: ContextVar[list[str]] = ContextVar(
    "paths staged within the current block"
)


def hadoop_path(spark: SparkSession | SparkContext, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path with any URI scheme."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()), jvm_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists."""
    file_system, jvm_path = hadoop_path(spark, path)
    return file_system.exists(jvm_path)


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the paths matching a glob pattern. Intended for patterns with few matches."""
    file_system, jvm_path = hadoop_path(spark, pattern)
    return [
        status.getPath().toString() for status in file_system.globStatus(jvm_path) or []
    ]


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path that all executors can access. It is deleted when the application exits.

    Without a checkpoint folder, this falls back to the warehouse, which executors also share. In
    local mode, the ``PITCHLAKE_LOCAL_SCRATCH`` environment variable overrides that fallback.
    """
    shared = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or (is_local(spark) and os.environ.get("PITCHLAKE_LOCAL_SCRATCH"))
        or spark.conf.get("spark.sql.warehouse.dir")
    )
    return f"{_create_app_folder(spark.sparkContext, shared)}/{prefix}-{uuid.uuid4().hex[:12]}"


@cache
def _create_app_folder(context: SparkContext, shared: str) -> str:
    """Create this application's subfolder of ``shared``; only the subfolder is deleted at exit."""
    path = f"{shared.rstrip('/')}/pitchlake-{uuid.uuid4().hex}"
    file_system, jvm_path = hadoop_path(context, path)
    file_system.mkdirs(jvm_path)

    # Hadoop's own deleteOnExit times out after 30 seconds, too short for a large folder.
    @atexit.register
    def delete_app_folder() -> None:
        with suppress(Py4JError, OSError):
            file_system.delete(jvm_path, True)

    return path


def staging_folder(spark: SparkSession) -> str:
    """Return a `scratch_folder` for a staged table, deleted by any enclosing `transient` block."""
    path = scratch_folder(spark, "stage")
    _SCOPED_STAGING_PATHS.get([]).append(path)
    return path


@contextmanager
def transient(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged within the block when it exits."""
    paths: list[str] = []
    token = _SCOPED_STAGING_PATHS.set(paths)
    try:
        yield
    finally:
        _SCOPED_STAGING_PATHS.reset(token)
        for path in paths:
            _delete_staged_path(spark, path)


def stage(rows: DataFrame) -> DataFrame:
    """Eagerly materialise ``rows`` as Parquet and read them back, truncating lineage."""
    spark = rows.sparkSession
    path = staging_folder(spark)
    rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _STAGED_PATHS[staged] = path
    return staged


def stage_with_metrics(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, dict]:
    """Like `stage`, but also return table-level metrics computed in the same pass."""
    observed, observation = observe(rows, **metrics)
    return stage(observed), observation.get


def observe(rows: DataFrame, /, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach named metrics to be collected by the next action on the returned DataFrame."""
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *metric_exprs), observation


def release_staged(*tables: DataFrame | None) -> None:
    """Delete the files of tables returned by `stage`. Other arguments are ignored."""
    for staged in tables:
        path = None if staged is None else _STAGED_PATHS.pop(staged, None)
        if path:
            _delete_staged_path(staged.sparkSession, path)


def _delete_staged_path(spark: SparkSession, staged_path: str) -> None:
    file_system, jvm_path = hadoop_path(spark, staged_path)
    file_system.delete(jvm_path, True)
