"""Write, list and read many small files on the executors using PyArrow file systems.

Spark's built-in writers cannot set file names, and its readers hold the full listing on the driver.

Paths come from captured data. A segment that is not a safe file name, such as ``..`` or one longer
than 255 bytes, is percent-encoded and prefixed with ``%~``. Any overflow continues in
subdirectories prefixed with ``%+``. All public functions take and return unencoded paths.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, count_if, zeroifnull

from pitchlake.functions.times import from_epoch_millis
from pitchlake.session import get_shuffle_partitions
from pitchlake.sources.locations import Location
from pitchlake.workspace import stage_with_metrics

_MAX_NAME_BYTES = 255
_ENCODED, _CONTINUED = "%~", "%+"
# Access to small remote files is I/O-bound, so each task runs this many concurrent requests.
_REQUESTS_PER_TASK = 16
_FILES_PER_READ = 256


def write_files(objects: DataFrame, root: str, *, overwrite: bool = True) -> int:
    """Write each ``(path, content)`` row to the file ``root/path`` and return the row count.

    Each file is written atomically, and task retries are idempotent. If ``overwrite`` is false,
    existing files are left unchanged.
    """
    location = Location.of(objects.sparkSession, root)

    def write_batches(batches):
        client = _FileSystemClient(location)
        put = client.put if overwrite else client.put_new
        for batch in batches:
            results = client.each(put, batch["path"].to_pylist(), batch["content"])
            yield pa.record_batch({"files": pa.array([len(results)], pa.int64())})

    counts = objects.select("path", "content").mapInArrow(write_batches, "files bigint")
    return counts.agg(zeroifnull(F.sum("files"))).first()[0]


def modified_at(spark: SparkSession, root: str, path: Column) -> Column:
    """Return the modification time of ``root/path``, or null for a missing file or null path."""
    location = Location.of(spark, root)

    def get_mtimes(paths: pa.Array) -> pa.Array:
        client = _FileSystemClient(location)
        return pa.array(client.each(client.millis, paths.to_pylist()), pa.int64())

    return from_epoch_millis(arrow_udf(get_mtimes, "bigint").asNondeterministic()(path))


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``(path, modified_at)`` for all files under ``root``, one directory level per job."""
    location = Location.of(spark, root)

    def list_children(batches):
        client = _FileSystemClient(location)
        for batch in batches:
            listings = client.each(client.children, batch["place"].to_pylist())
            entries = [child for listing in listings for child in listing]
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

    schema = "place string, path string, is_folder boolean, millis bigint"
    levels = []
    folders = spark.sql("SELECT '' AS place")
    pending_count = 1
    while pending_count:
        repartitioned = folders.repartition(get_shuffle_partitions(spark), "place")
        level, metrics = stage_with_metrics(
            repartitioned.mapInArrow(list_children, schema),
            folders=count_if("is_folder"),
        )
        levels.append(level)
        folders = level.filter("is_folder").select("place")
        pending_count = metrics["folders"]
    files = reduce(DataFrame.union, levels).filter("NOT is_folder")
    return files.select("path", from_epoch_millis(col("millis")).alias("modified_at"))


def with_content(files: DataFrame, root: str) -> DataFrame:
    """Add a ``content`` column with the text of the file at ``root/path``."""
    location = Location.of(files.sparkSession, root)

    def read_contents(batches):
        client = _FileSystemClient(location)
        for batch in batches:
            for offset in range(0, len(batch), _FILES_PER_READ):
                chunk = batch.slice(offset, _FILES_PER_READ)
                contents = client.each(client.get, chunk["path"].to_pylist())
                yield chunk.append_column("content", pa.array(contents, pa.string()))

    repartitioned = files.repartition(
        get_shuffle_partitions(files.sparkSession), "path"
    )
    return repartitioned.mapInArrow(
        read_contents, f"{files.schema.toDDL()}, content string"
    )


class _FileSystemClient:
    """Executor-side client for accessing files by path relative to a Hadoop URI."""

    def __init__(self, location: Location):
        self.system, self.base = location.connect()

    def each(self, func: Callable, *iterables: Iterable) -> list:
        if self.system.type_name == "local":
            return list(map(func, *iterables))
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            return list(pool.map(func, *iterables))

    def children(self, folder: str) -> list[dict]:
        selector = fs.FileSelector(
            f"{self.base}/{folder}".rstrip("/"), allow_not_found=True
        )
        return [
            {
                "place": os.path.join(folder, child.base_name),
                "path": _decode_path(os.path.join(folder, child.base_name)),
                "is_folder": not child.is_file,
                "millis": (child.mtime_ns or 0) // 1_000_000,
            }
            for child in self.system.get_file_info(selector)
        ]

    def millis(self, path: str | None) -> int | None:
        file_info = (
            None if path is None else self.system.get_file_info(self._place(path))
        )
        return (
            (file_info.mtime_ns or 0) // 1_000_000
            if file_info and file_info.is_file
            else None
        )

    def get(self, path: str) -> str:
        with self.system.open_input_stream(
            self._place(path), compression=None
        ) as stream:
            return stream.readall().decode(errors="replace")

    def put(self, path: str, content: pa.StringScalar) -> None:
        """Write a file atomically: by direct upload on S3 or GCS, else by renaming a temp file."""
        final_path = write_path = self._place(path)
        if self.system.type_name not in ("s3", "gcs"):
            folder = os.path.dirname(final_path)
            self.system.create_dir(folder)
            write_path = f"{folder}/.{uuid.uuid4().hex}.tmp"
        with self.system.open_output_stream(
            write_path, compression=None, metadata={"Content-Type": "application/json"}
        ) as stream:
            stream.write(content.as_buffer())
        if write_path != final_path:
            self.system.move(write_path, final_path)

    def put_new(self, path: str, content: pa.StringScalar) -> None:
        if self.millis(path) is None:
            self.put(path, content)

    def _place(self, path: str) -> str:
        return "/".join([self.base, *map(_encode_path_segment, path.split("/"))])


def _encode_path_segment(piece: str) -> str:
    is_reserved = piece in ("", ".", "..") or piece.startswith((_ENCODED, _CONTINUED))
    if not (is_reserved or "\0" in piece or len(piece.encode()) > _MAX_NAME_BYTES):
        return piece
    encoded = quote(piece)
    chunk_size = _MAX_NAME_BYTES - len(_ENCODED)
    chunks = (encoded[i : i + chunk_size] for i in range(0, len(encoded), chunk_size))
    return _ENCODED + f"/{_CONTINUED}".join(chunks)


def _decode_path(encoded_path: str) -> str:
    segments = encoded_path.replace(f"/{_CONTINUED}", "").split("/")
    return "/".join(
        (
            unquote(segment.removeprefix(_ENCODED))
            if segment.startswith(_ENCODED)
            else segment
        )
        for segment in segments
    )
