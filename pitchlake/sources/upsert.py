"""A merge-on-read Parquet table that supports upserts by key."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from pitchlake.operators.keyed import get_latest_records, only_in
from pitchlake.sources.tables import read_or_empty
from pitchlake.workspace import glob_paths


@dataclass(frozen=True)
class UpsertTable:
    """A table that resolves each key to the record with the highest ``version``.

    Records are merged on read. Upserts only append files, so their cost scales with the batch
    rather than the table, and late, replayed or partially written batches are safe. `compact`
    limits read amplification.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    version: Sequence[str]
    compact_every: int = 100

    def read(self) -> DataFrame:
        """Return the latest record for each key."""
        return get_latest_records(self._versions(), self.key, self.version)

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing ones. Older versions never replace newer ones."""
        self._append(get_latest_records(df, self.key, self.version), self._generation())

    def upsert_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch, compacting the table every ``compact_every`` batches."""
        self.upsert(batch_df)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact()

    def changes(self, df: DataFrame) -> DataFrame:
        """Return the rows an upsert would make current, reading only stored keys and versions."""
        incoming_df = get_latest_records(df, self.key, self.version)
        stored_versions_df = (
            only_in(self._versions(), df, self.key)
            .groupBy(*self.key)
            .agg(F.max(struct(*self.version)).alias("_stored"))
        )
        is_newer = col("_stored").isNull() | (struct(*self.version) > col("_stored"))
        return (
            incoming_df.join(stored_versions_df, list(self.key), "left")
            .filter(is_newer)
            .drop("_stored")
        )

    def compact(self) -> None:
        """Write a new generation containing only the latest record for each key.

        Earlier ``generation=N`` directories are retained for in-flight readers. The table owner
        can delete them later.
        """
        self._append(self.read(), self._generation() + 1)

    def _append(self, df: DataFrame, generation: int) -> None:
        df.write.mode("append").parquet(f"{self.path}/generation={generation}")

    def _versions(self) -> DataFrame:
        generation_dir = f"{self.path}/generation={self._generation()}"
        return read_or_empty(self.spark, generation_dir, self.schema)

    def _generation(self) -> int:
        """Return the latest generation whose first write was committed."""
        markers = glob_paths(self.spark, f"{self.path}/generation=*/_SUCCESS")
        return max(
            (int(path.split("/")[-2].partition("=")[2]) for path in markers), default=0
        )
