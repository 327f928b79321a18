"""Event document storage: one JSON file per match, plus a Parquet catalogue of the same documents.

Single-match consumers read the JSON file directly. Analytics read the catalogue instead, because
listing or opening millions of small objects for every query is slow. The JSON file is the source
of truth for whether a match still needs to be fetched.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, split, struct, when

from pitchlake.functions import paths
from pitchlake.functions.times import time_literal, utc_now
from pitchlake.operators.keyed import lookup_join, not_in
from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.files import list_files, modified_at, with_content, write_files
from pitchlake.sources.tables import read_or_empty
from pitchlake.workspace import exists, observe, stage

_CATALOGUE_SCHEMA = f"{TABLE_SCHEMAS['stored_objects']}, match_id bigint, event_count bigint, run_id string"


@dataclass(frozen=True)
class ArtifactStore:
    """Documents under ``files``, catalogued in ``catalogue``, on top of ``inherited`` objects."""

    files: str
    catalogue: str
    inherited: DataFrame

    def objects(self, *, without_run: str | None = None) -> DataFrame:
        """Return each object's latest ``(path, modified_at, content)``, optionally excluding a run.

        Paths with multiple versions are identified first, without reading content. As long as
        there are few of them, no content is shuffled.
        """
        versions = self._all_saves().withColumn(
            "order", struct("catalogued", "modified_at")
        )
        if without_run is not None:
            versions = versions.filter(~col("run_id").eqNullSafe(without_run))
        path_stats = versions.groupBy("path").agg(
            F.max("order").alias("last"), count("*").alias("n")
        )
        return (
            lookup_join(versions, stage(path_stats.filter("n > 1")), ["path"])
            .filter(isnull("last") | (col("order") == col("last")))
            .select(self.inherited.columns)
        )

    def versions(self) -> DataFrame:
        """Return each version's ``match_path``, with its run, match and event count if known."""
        documents = self._all_saves().filter(paths.is_artifact(col("path")))
        return documents.select(
            paths.artifact_folder(col("path")).alias("match_path"),
            "catalogued",
            "run_id",
            "match_id",
            "event_count",
        )

    def written_by(self, run_id: str) -> DataFrame:
        """Return the objects written by the given run."""
        return (
            self._all_saves()
            .filter(col("run_id") == run_id)
            .select(self.inherited.columns)
        )

    def file_time(self, match_path: Column) -> Column:
        """Return a match file's modification time, read at execution time, or null if missing."""
        spark = self.inherited.sparkSession
        if not exists(spark, self.files):
            return lit(None).cast("timestamp_ntz")
        return modified_at(spark, self.files, paths.artifact_path(match_path))

    def next_time(self) -> datetime:
        """Return the current time, advanced if needed so the next write is the latest version."""
        latest_ts = self._all_saves().agg(F.max("modified_at")).first()[0]
        return (
            max(utc_now(), latest_ts + timedelta(microseconds=1))
            if latest_ts
            else utc_now()
        )

    def save(
        self, documents: DataFrame, run_id: str, saved_at: datetime, *, overwrite: bool
    ) -> int:
        """Write ``(match_id, match_path, content, event_count)`` rows and return their count.

        Other documents are unaffected. The catalogue is written first, so a failure between the
        two writes leaves the file missing and the match is refetched. ``documents`` is read twice
        and should be staged.
        """
        objects = documents.select(
            paths.artifact_path(col("match_path")).alias("path"),
            time_literal(saved_at).alias("modified_at"),
            "content",
            "match_id",
            "event_count",
            lit(run_id).alias("run_id"),
        )
        objects.write.mode("append").parquet(self.catalogue)
        return write_files(objects, self.files, overwrite=overwrite)

    def adopt_files(self) -> int:
        """Catalogue externally written files so analytics can see them, and return their count."""
        listing = list_files(self.inherited.sparkSession, self.files)
        documents = listing.filter(paths.is_artifact(col("path")))
        return self.adopt(not_in(documents, self._all_saves(), ["path"]))

    def adopt(self, files: DataFrame) -> int:
        """Catalogue the files given as ``(path, modified_at)`` rows and return their count."""
        objects, observation = observe(
            with_content(files, self.files), files=count("*")
        )
        objects.write.mode("append").parquet(self.catalogue)
        return observation.get["files"]

    def _all_saves(self) -> DataFrame:
        catalogued = read_or_empty(
            self.inherited.sparkSession, self.catalogue, _CATALOGUE_SCHEMA
        )
        return self.inherited.selectExpr("*", "false AS catalogued").unionByName(
            catalogued.selectExpr("*", "true AS catalogued"), allowMissingColumns=True
        )


def build_artifact_index(objects: DataFrame) -> DataFrame:
    """Return one row per event document, parsing its path if it follows the standard layout."""
    documents = objects.filter(paths.is_artifact(col("path"))).withColumn(
        "match_path", paths.artifact_folder(col("path"))
    )
    is_standard = col("match_path").rlike(r"^[^/]++/[^/]++/[0-9]{6}/[0-9]{1,18}\z")
    return documents.withColumn(
        "pieces", when(is_standard, split("match_path", "/"))
    ).selectExpr(
        "match_path",
        "pieces[0] AS tournament_name",
        "pieces[1] AS season_id",
        "pieces[2] AS date",
        "cast(pieces[3] AS bigint) AS match_id",
        "cast(octet_length(content) AS bigint) AS size_bytes",
        "modified_at",
    )
