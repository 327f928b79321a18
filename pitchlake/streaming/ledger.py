"""Append-only streaming state tables that use range pruning to limit reads per micro-batch."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, spark_partition_id

from pitchlake.operators.keyed import not_in
from pitchlake.sources.tables import empty_table
from pitchlake.workspace import exists, glob_paths

# Number of segments at one level that are compacted into a single segment at the next level.
_COMPACTION_FAN_IN = 4
_ROWS_PER_PAGE = 256
_MAX_INTERVALS = 256


@dataclass(frozen=True)
class TickRanges:
    """Intervals covering the integer expression ``tick`` for all ``rows``, padded by ``margin``.

    The overall range is split at its largest gaps into a bounded number of intervals, so a late
    row adds its own small interval instead of widening an existing one.
    """

    rows: DataFrame
    tick: str
    margin: int = 0

    def holds(self, column: str) -> Column:
        """Build a range predicate on ``column`` that Parquet can check against page statistics."""

        def build_predicate(intervals: list[tuple[int, int]]) -> str:
            if mid := len(intervals) // 2:
                return f"({build_predicate(intervals[:mid])} OR {build_predicate(intervals[mid:])})"
            return "".join(
                f"{column} >= {low}L AND {column} <= {high}L" for low, high in intervals
            )

        return expr(build_predicate(self._intervals) or "false")

    @cached_property
    def _intervals(self) -> list[tuple[int, int]]:
        ticks_df = self.rows.selectExpr(_as_tick(self.tick)).distinct()
        min_tick, max_tick = ticks_df.agg(F.min("tick"), F.max("tick")).first()
        if min_tick is None:
            return []
        previous_tick = lag("tick").over(Window.partitionBy("part").orderBy("tick"))
        gaps = (
            ticks_df.repartitionByRange("tick")
            .withColumn("part", spark_partition_id())
            .select(previous_tick.alias("before"), "tick")
            .withColumn("width", expr("double(tick) - double(before)"))
            .filter(col("width") > 2 * self.margin + 1)
            .orderBy(desc("width"))
            .take(_MAX_INTERVALS - 1)
        )
        bounds = [
            min_tick,
            *(bound for gap in sorted(gaps) for bound in gap[:2]),
            max_tick,
        ]
        return [
            (max(low - self.margin, -(2**63)), min(high + self.margin, 2**63 - 1))
            for low, high in zip(bounds[::2], bounds[1::2])
        ]


@dataclass(frozen=True)
class SegmentedStateStore:
    """State stored as Parquet segments under ``path/batches=FIRST-LAST``, each sorted by ``tick``.

    ``tick`` is an integer SQL expression, usually the event time, that is equal for duplicate rows
    and close for rows that arrive together. Compaction keeps the number of active segments
    logarithmic in the number of batches. Superseded segments are retained for in-flight readers.
    The table owner can delete them later.
    """

    spark: SparkSession
    path: str
    schema: str
    tick: str

    def append(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently. A replay leaves the originally committed rows unchanged."""
        num_batches = 1
        while batch_id and batch_id % (num_batches * _COMPACTION_FAN_IN) == 0:
            num_batches *= _COMPACTION_FAN_IN
        if num_batches > 1:
            start_id = batch_id - num_batches
            self._write(
                self._open(list(self._segments(start_id, num_batches, batch_id))),
                start_id,
                num_batches,
            )
        self._write(batch_df.selectExpr("*", _as_tick(self.tick)), batch_id, 1)

    def append_new(
        self, batch_df: DataFrame, key: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Append and return one row per key not seen in earlier batches. Keys must be non-null."""
        existing_df = self.before(batch_id, TickRanges(batch_df, self.tick))
        self.append(not_in(batch_df.dropDuplicates(key), existing_df, key), batch_id)
        return self._open([self._folder(batch_id, 1)]).drop("tick")

    def before(self, batch_id: int, ranges: TickRanges | None = None) -> DataFrame:
        """Read all batches before ``batch_id``, optionally filtered to the given tick ranges."""
        num_batches = 1
        while num_batches < batch_id:
            num_batches *= _COMPACTION_FAN_IN
        segments = list(self._segments(0, num_batches, batch_id))
        df = self._open(segments)
        return (df.filter(ranges.holds("tick")) if ranges and segments else df).drop(
            "tick"
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        markers = glob_paths(self.spark, f"{self.path}/batches=*/_SUCCESS")
        last_batch_ids = (
            int(marker.split("/")[-2].rpartition("-")[2]) for marker in markers
        )
        return self.before(max(last_batch_ids, default=-1) + 1)

    def _segments(self, start_id: int, num_batches: int, end_id: int) -> Iterator[str]:
        """Yield the fewest segments covering a batch range before ``end_id``, with no listing."""
        if start_id + num_batches <= end_id and self._is_committed(
            start_id, num_batches
        ):
            yield self._folder(start_id, num_batches)
        elif step := num_batches // _COMPACTION_FAN_IN:
            for child_start_id in range(
                start_id, min(start_id + num_batches, end_id), step
            ):
                yield from self._segments(child_start_id, step, end_id)

    def _write(self, df: DataFrame, start_id: int, num_batches: int) -> None:
        if not self._is_committed(start_id, num_batches):
            (
                df.orderBy("tick")
                .write.option("parquet.page.row.count.limit", _ROWS_PER_PAGE)
                .parquet(self._folder(start_id, num_batches), mode="overwrite")
            )

    def _open(self, segments: list[str]) -> DataFrame:
        schema = f"{self.schema}, tick bigint"
        if not segments:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*segments)

    def _is_committed(self, start_id: int, num_batches: int) -> bool:
        return exists(self.spark, f"{self._folder(start_id, num_batches)}/_SUCCESS")

    def _folder(self, start_id: int, num_batches: int) -> str:
        return f"{self.path}/batches={start_id}-{start_id + num_batches - 1}"


def _as_tick(expression: str) -> str:
    return f"coalesce(bigint({expression}), 0) AS tick"
