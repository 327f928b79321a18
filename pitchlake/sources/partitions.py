"""Write many new Parquet partitions to a local or mounted disk using PyArrow on the executors.

Without its native library, Hadoop spawns a ``chmod`` process for every directory, file and checksum
it creates on such a disk. For small partitions, that takes far longer than writing the rows.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import batched, chain, groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8, when

from pitchlake.sources.locations import Location

EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Characters that Spark and Hive percent-encode in partition directory names.
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_SPARK_SCHEMA_METADATA_KEY = "org.apache.spark.sql.parquet.row.metadata"
_BATCHES_PER_ROW_GROUP = 16


def partition_value(column: str) -> Column:
    """Return the partition value as a string, mapping null and empty to the default partition."""
    value = make_valid_utf8(col(column).cast("string"))
    return when(value != "", value).otherwise(EMPTY_PARTITION)


@contextmanager
def adding_partitions(rows: DataFrame, column: str, table: Location) -> Iterator[int]:
    """Write partitions that do not yet exist in the table and yield their total row count.

    Each task writes one file per distinct value of ``column`` in its input. Partitions are staged
    in a hidden sibling directory and moved into the table only if the ``with`` block succeeds.
    """
    file_system, root = table.connect()
    batch_id = uuid.uuid4().hex
    staging_dir = f"{os.path.dirname(root)}/.partitions-{batch_id}"
    schema = rows.drop(column).schema.toNullable().json()
    file_system.create_dir(f"{staging_dir}/done")
    try:
        counts = (
            rows.withColumn(column, partition_value(column))
            .sortWithinPartitions(column)
            .mapInArrow(
                partial(_write, staging_dir, batch_id, column, schema), "rows bigint"
            )
        )
        yield sum(task_result.rows for task_result in counts.collect())
        if partition_dirs := os.listdir(f"{staging_dir}/done"):
            file_system.create_dir(root)
        for partition_dir in partition_dirs:
            os.rename(f"{staging_dir}/done/{partition_dir}", f"{root}/{partition_dir}")
    finally:
        file_system.delete_dir(staging_dir)


def _write(
    hidden: str,
    batch_id: str,
    column: str,
    schema: str,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write each partition file atomically, with a deterministic name so retries are idempotent."""
    context, rows_written = TaskContext.get(), 0
    temp_path = f"{hidden}/attempt-{context.taskAttemptId()}"
    for value, slices in groupby(_pieces(batches, column), itemgetter(0)):
        rows_written += _write_file(temp_path, schema, (batch for _, batch in slices))
        escaped = _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        partition_dir = f"{hidden}/done/{column}={escaped}"
        os.makedirs(partition_dir, exist_ok=True)
        os.replace(
            temp_path,
            f"{partition_dir}/part-{context.partitionId():05}-{batch_id}.snappy.parquet",
        )
    yield pa.record_batch({"rows": pa.array([rows_written], pa.int64())})


def _pieces(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches where ``column`` changes and yield ``(value, slice)``, dropping that column."""
    for batch in batches:
        columns = list(map(_conform_nullability, batch.columns, batch.schema))
        conformed = pa.record_batch(columns, schema=batch.schema)
        runs = pc.run_end_encode(conformed[column])
        data_batch = conformed.drop_columns(column)
        bounds = pairwise([0, *runs.run_ends.to_pylist()])
        for value, (start, end) in zip(runs.values.to_pylist(), bounds):
            yield value, data_batch[start:end]


def _conform_nullability(values: pa.Array, field: pa.Field) -> pa.Array:
    """Recursively drop the validity bitmaps of non-nullable fields.

    Spark leaves nulls in the required fields of a null struct or variant, which Arrow's Parquet
    writer rejects. ``values`` must not be a slice.
    """
    dtype, children = values.type, None
    if pa.types.is_struct(dtype):
        children = [
            _conform_nullability(values.field(i), child)
            for i, child in enumerate(dtype)
        ]
    elif pa.types.is_nested(dtype):
        children = [_conform_nullability(values.values, dtype.field(0))]
    validity, *data_buffers = values.buffers()[: dtype.num_buffers]
    buffers = [validity if field.nullable else None, *data_buffers]
    return pa.Array.from_buffers(dtype, len(values), buffers, children=children)


def _write_file(path: str, schema: str, batches: Iterator[pa.RecordBatch]) -> int:
    row_groups = map(pa.Table.from_batches, batched(batches, _BATCHES_PER_ROW_GROUP))
    first_group, rows_written = next(row_groups), 0
    arrow_schema = first_group.schema.with_metadata(
        {_SPARK_SCHEMA_METADATA_KEY: schema}
    )
    with pq.ParquetWriter(path, arrow_schema, write_page_checksum=True) as writer:
        for row_group in chain([first_group], row_groups):
            writer.write_table(row_group)
            rows_written += len(row_group)
    return rows_written
