"""DataFrame helpers that avoid shuffling text and keep temporary columns out of users' tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake import workspace
from pitchlake.llm.arrays import SLICE_BYTES, byte_view, iter_slices
from pitchlake.memory import release_idle_memory
from pitchlake.operators.keyed import lookup_join
from pitchlake.session import preferring

ColumnBuilder = Callable[[Column], Mapping[str, Column]]


def text_or_empty(name: str) -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return coalesce(col(name), lit(""))


def valid_utf8_text(name: str) -> Column:
    """Like `text_or_empty`, but also replace invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(text_or_empty(name))


def digest(text: Column) -> Column:
    """Hash a text to a 128-bit join key for results, so row ids need not be unique or present."""
    return unhex(substring(sha2(text, 256), 1, 32))


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it no longer collides with a column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names or f"_other_{name}" in existing_names:
        name += "_"
    return name


def pack_columns(rows: DataFrame, without: str) -> Column:
    """Pack all columns into a struct to avoid collisions with temporary columns.

    The column named by ``without`` is replaced with an empty string.
    """
    return struct(
        *(
            (
                lit("").alias(name)
                if name == without
                else col(f"`{name.replace('`', '``')}`")
            )
            for name in rows.columns
        )
    )


def derive_columns(
    rows: DataFrame, value: Column, build_columns: ColumnBuilder
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``build_columns`` derives from it."""
    value_col = unique_column_name(rows, "_value")
    return (
        rows.withColumn(value_col, value)
        .withColumns(dict(build_columns(col(value_col))))
        .drop(value_col)
    )


def join_results(
    rows: DataFrame, key: Column, results: DataFrame, build_columns: ColumnBuilder
) -> DataFrame:
    """Left join ``results`` on ``key`` and add columns built from the matched row (null if none)."""
    key_col = unique_column_name(rows, "_key")
    result_col = unique_column_name(rows, "_found")
    result_struct = struct(*results.drop("key").columns)
    lookup = results.select(col("key").alias(key_col), result_struct.alias(result_col))
    joined = lookup_join(rows.withColumn(key_col, key), lookup, [key_col])
    return joined.withColumns(dict(build_columns(col(result_col)))).drop(
        key_col, result_col
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared staging directory, then free shuffle files and memory."""
    cleanup_conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with preferring(rows.sparkSession, cleanup_conf_key, "true"):
        staged = workspace.stage(rows)
    release_idle_memory(rows.sparkSession)
    return staged


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` with `settle` and count those that satisfy ``condition``."""
    observed, observation = workspace.observe(rows, rows=count_if(expr(condition)))
    return settle(observed), observation.get["rows"]


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap a function on Arrow arrays as a UDF. Its first argument must contain non-null texts.

    ``func`` receives a few megabytes of text at a time, regardless of Spark's batch size.
    """
    _limit_arrow_batch_size(SparkSession.active())

    def apply(texts: pa.Array, *other_arrays: pa.Array) -> pa.Array:
        slices = iter_slices(byte_view(texts)[1])
        return pa.concat_arrays(
            [
                func(texts[row_slice], *(arr[row_slice] for arr in other_arrays))
                for row_slice in slices
            ]
        )

    return arrow_udf(apply, result_type)


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Mapping]],
    schema: str | StructType,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that takes non-empty batches and yields columns by name."""
    _limit_arrow_batch_size(rows.sparkSession)
    spark_schema = (
        StructType.fromDDL(schema) if isinstance(schema, str) else schema.toNullable()
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def apply(batches):
        for columns in func(filter(len, batches)):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return rows.mapInArrow(apply, spark_schema)


def map_texts(
    texts: DataFrame, func: Callable[[pa.Array], Mapping], schema: str
) -> DataFrame:
    """Apply ``func`` to a single-column DataFrame of texts, a few megabytes at a time."""

    def apply(batches):
        for batch in batches:
            column = batch.column(0)
            yield from (
                func(column[row_slice])
                for row_slice in iter_slices(byte_view(column)[1])
            )

    return map_batches(texts, apply, schema)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))


class _SelfContainedPickle:
    """A wrapper that unpickles as the given object, even on executors without this package."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the user has set it, because batches are copied off-heap."""
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if not spark.conf.get(conf_key, None):
        spark.conf.set(conf_key, SLICE_BYTES * 15 // 16)
