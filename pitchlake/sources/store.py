"""Storage layer for Parquet tables partitioned by run ID and for match event documents."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from glob import glob
from urllib.parse import unquote

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    lit,
    regexp_extract,
    replace,
    struct,
    to_json,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from pitchlake.operators.keyed import not_in, only_in
from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.session import limit_listing_parallelism, get_shuffle_partitions
from pitchlake.sources.artifacts import ArtifactStore
from pitchlake.sources.locations import Location
from pitchlake.sources.partitions import (
    EMPTY_PARTITION,
    adding_partitions,
    partition_value,
)
from pitchlake.sources.tables import (
    empty_table,
    read_or_empty,
    create_small_table,
    table_path,
)
from pitchlake.workspace import exists, glob_paths, observe

logger = logging.getLogger(__name__)

_CATALOG_UTILS_CLASS = "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"

MANAGED_TABLES = ("seasons", "season_matches", "monthly_matches")
RUN_METADATA_TABLES = (
    "run_settings",
    "step_reports",
    "tournament_outcomes",
    "month_outcomes",
    "match_outcomes",
    "run_failures",
    "scrape_runs",
)


class Store:
    """Tables under ``location/raw/TABLE/run_id=RUN``, on any Hadoop-compatible file system.

    A missing table is read as an empty DataFrame with its declared schema. ``history`` optionally
    points to a directory of ``NAME.parquet`` tables from earlier runs, or to another store. It is
    read in place as part of this store and never modified, so a large archive need not be copied.
    A partition in this store takes precedence over historical rows with the same run ID.
    ``documents`` is the root of the per-match files and defaults to ``location/artifacts``.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        history: str | None = None,
        documents: str | None = None,
    ):
        if history is not None and not exists(spark, history):
            raise FileNotFoundError(f"The history folder {history} does not exist.")
        self.spark = spark
        self.location = location.rstrip("/")
        self.history = history
        self.documents = documents or f"{self.location}/artifacts"
        self._views: set[str] = set()
        self._running: str | None = None
        self._listed: dict[str, DataFrame] = {}

    @property
    def artifacts(self) -> ArtifactStore:
        """The artifact store for event documents."""
        return ArtifactStore(
            files=self.documents,
            catalogue=self.path("stored_objects"),
            inherited=self._inherited("stored_objects"),
        )

    def path(self, name: str) -> str:
        """Return the directory that contains a table's run partitions."""
        return f"{self.location}/raw/{name}"

    def is_begun(self) -> bool:
        """Return whether any table has been written to this store."""
        return exists(self.spark, self.path(""))

    @contextmanager
    def running(self, run_id: str) -> Iterator[None]:
        """Cache other runs' file listings within the block. This run must be the only writer."""
        self._running = run_id
        try:
            yield
        finally:
            self._running, self._listed = None, {}

    def table(self, name: str, *, without_run: str | None = None) -> DataFrame:
        """Read all runs of a table with its declared schema, without deduplicating.

        During planning, a run passes its own ID as ``without_run`` to exclude its own output. A
        retry then sees the same state as the first attempt and rewrites the full partition
        instead of only the remaining rows.
        """
        df = self._with_history(name, self._partitions(name))
        run_id_col = col(_run_id_column(name))
        active_run = self._running
        if active_run not in (None, without_run) and exists(
            self.spark, self._run_path(name, active_run)
        ):
            df = df.filter(~run_id_col.eqNullSafe(active_run)).unionByName(
                self.run_rows(name, active_run)
            )
        return (
            df
            if without_run is None
            else df.filter(~run_id_col.eqNullSafe(without_run))
        )

    def merged_table(self, name: str) -> DataFrame:
        """Like `table`, but merge schemas across runs. Columns missing from a file are null."""
        schema = StructType.fromDDL(TABLE_SCHEMAS[name])
        if not read_or_empty(self.spark, self.path(name), schema).isEmpty():
            with limit_listing_parallelism(self.spark):
                merged_schema = self.spark.read.parquet(
                    self.path(name), mergeSchema=True
                ).schema
            schema = StructType(
                [*schema, *(f for f in merged_schema if f.name not in schema.names)]
            )
        store_df = read_or_empty(self.spark, self.path(name), schema)
        return self._with_history(name, store_df.fillna({_run_id_column(name): ""}))

    def current(self, name: str) -> DataFrame:
        """Read a table for reporting, using the current documents and all loaded log files."""
        if name == "stored_objects":
            return self.artifacts.objects()
        if name == "network_log" and (load_paths := self._loads()):
            loaded_df = self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(*load_paths)
            return self._inherited(name).unionByName(loaded_df)
        return self.table(name)

    def load_path(self, load_id: str) -> str:
        """Return the output directory for one load of raw log files."""
        return f"{self.path('log_loads')}/load={load_id}"

    def run_rows(self, name: str, run_id: str) -> DataFrame:
        """Read one run's partition of a table without listing other partitions."""
        df = read_or_empty(
            self.spark, self._run_path(name, run_id), TABLE_SCHEMAS[name]
        )
        return df.withColumn(_run_id_column(name), lit(run_id))

    def write(self, name: str, rows: DataFrame) -> int:
        """Overwrite the run partitions present in ``rows`` and return the row count.

        Other partitions are preserved, so writing an empty DataFrame is a no-op. Existing files
        are replaced only after the whole write succeeds.
        """
        return self._report(name, self._replace(name, rows))

    def write_runs(self, name: str, rows: DataFrame) -> int:
        """Like `write`, for many runs: small runs get one file and large runs span many tasks.

        On a local or mounted disk, new partitions use a fast path; see `partitions`.
        """
        column = _run_id_column(name)
        table_location = Location.of(self.spark, self.path(name))
        if not table_location.address.startswith("file:"):
            return self.write(name, _cluster_by(rows, column))
        partition_dirs = glob(f"{column}=*", root_dir=table_location.connect()[1])
        new_df, overwrite_df = (
            _split_by_existing_partitions(rows, column, partition_dirs)
            if partition_dirs
            else (rows, None)
        )
        with adding_partitions(
            _cluster_by(new_df, column), column, table_location
        ) as row_count:
            if overwrite_df is not None:
                row_count += self._replace(name, _cluster_by(overwrite_df, column))
        return self._report(name, row_count)

    def register_views(self, *names: str) -> None:
        """Register temporary views that refresh on write. Defaults to the managed tables."""
        for name in names or MANAGED_TABLES:
            self.merged_table(name).createOrReplaceTempView(name)
            self._views.add(name)

    def sql(self, text: str, /, **parameters: object) -> DataFrame:
        """Run SQL against the views. ``:name`` parameters are bound, never interpolated."""
        if not self._views:
            self.register_views()
        return self.spark.sql(text, args=parameters)

    def first(self, text: str, /, **parameters: object) -> Row | None:
        """Return the first row of a query, or None if the result is empty."""
        return self.sql(text, **parameters).first()

    def _replace(self, name: str, rows: DataFrame) -> int:
        observed_df, observation = observe(rows, rows=count("*"))
        (
            observed_df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(_run_id_column(name))
            .parquet(self.path(name))
        )
        return observation.get["rows"]

    def _report(self, name: str, row_count: int) -> int:
        logger.info("table=%s rows_written=%d", name, row_count)
        if name in self._views:
            self.register_views(name)
        return row_count

    def _run_path(self, name: str, run_id: str) -> str:
        catalog_utils = getattr(self.spark._jvm, _CATALOG_UTILS_CLASS)
        return f"{self.path(name)}/{catalog_utils.getPartitionPathString(_run_id_column(name), run_id)}"

    def _loads(self) -> list[str]:
        markers = glob_paths(self.spark, f"{self.load_path('*')}/_SUCCESS")
        log_dirs = (f"{marker.removesuffix('_SUCCESS')}table=log" for marker in markers)
        return [log_dir for log_dir in log_dirs if exists(self.spark, log_dir)]

    def _partitions(self, name: str) -> DataFrame:
        # The declared schema keeps IDs like "007" as strings; Spark reads an empty ID back as null.
        return self._open(self.path(name), name).fillna({_run_id_column(name): ""})

    def _with_history(self, name: str, store_df: DataFrame) -> DataFrame:
        history_df = self._inherited(name)
        if self.history is not None and (run_ids := _list_stored_run_ids(store_df)):
            is_superseded = col(_run_id_column(name)).isin(*run_ids)
            history_df = history_df.filter(~is_superseded.eqNullSafe(True))
        return history_df.unionByName(store_df, allowMissingColumns=True)

    def _inherited(self, name: str) -> DataFrame:
        if self.history is None:
            return empty_table(self.spark, TABLE_SCHEMAS[name])
        path = table_path(self.history, name)
        history_store = Store(self.spark, self.history)
        is_other_store = (
            history_store.location != self.location and history_store.is_begun()
        )
        if is_other_store and not exists(self.spark, path):
            return history_store.current(name)
        return self._open(path, name)

    def _open(self, path: str, name: str) -> DataFrame:
        cache = {} if self._running is None else self._listed
        if path not in cache:
            cache[path] = read_or_empty(self.spark, path, TABLE_SCHEMAS[name])
        return cache[path]


def with_run_id_from_path(rows: DataFrame, name: str) -> DataFrame:
    """Derive the run ID from the file path for rows read directly from a store table's files."""
    run_id = regexp_extract("_metadata.file_path", "=([^/=]*)/[^/]*$", 1)
    # The ID is escaped twice, as a directory name and as a URI. Neither encodes a space as "+".
    for _ in range(2):
        run_id = url_decode(replace(run_id, lit("+"), lit("%2B")))
    return rows.withColumn(
        _run_id_column(name), when(run_id == EMPTY_PARTITION, "").otherwise(run_id)
    )


def _cluster_by(rows: DataFrame, column: str) -> DataFrame:
    salted_df = rows.withColumn("_spread", xxhash64(to_json(struct("*"))))
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    return salted_df.repartitionByRange(num_partitions, column, "_spread").drop(
        "_spread"
    )


def _split_by_existing_partitions(
    rows: DataFrame, column: str, partition_dirs: list[str]
) -> list[DataFrame]:
    """Split rows into those for new partitions and those for existing ``partition_dirs``."""
    values = [
        {"_value": unquote(dir_name.partition("=")[2])} for dir_name in partition_dirs
    ]
    existing_df = create_small_table(rows.sparkSession, values, "_value string")
    keyed_df = rows.withColumn("_value", partition_value(column))
    return [
        join_fn(keyed_df, existing_df, ["_value"]).drop("_value")
        for join_fn in (not_in, only_in)
    ]


def _list_stored_run_ids(df: DataFrame) -> set[str]:
    """Parse run IDs from input file paths, decoding both the URI and directory name escaping."""
    encoded_ids = {file.split("/")[-2].partition("=")[2] for file in df.inputFiles()}
    return {
        "" if value == EMPTY_PARTITION else unquote(unquote(value))
        for value in encoded_ids
    }


def _run_id_column(name: str) -> str:
    return "scrape_run_id" if name == "scrape_runs" else "run_id"
