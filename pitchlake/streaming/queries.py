"""Entry points for running streaming jobs on a directory of input tables or a store.

Each call processes the files added since the last call with the same ``location``, then stops and
returns the cumulative result. Without ``location``, it starts with empty state in a scratch
directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.inputs import Source, read_tables
from pitchlake.streaming.batches import read_table_stream
from pitchlake.streaming.matches import (
    ArtifactUpsert,
    FixtureUpsert,
    NewMatches,
    RunProgress,
)
from pitchlake.streaming.traffic import ErrorRates, LogIngest, ResponsePairing
from pitchlake.workspace import scratch_folder


def _process_available_data(
    job, spark: SparkSession, data_dir: Source, *tables: str
) -> DataFrame:
    streams = (read_table_stream(spark, data_dir, name) for name in tables)
    job.start(*streams).awaitTermination()
    return job.read()


def stream_log_ingest(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Ingest new log files into a deduplicated table of responses."""
    job = LogIngest(spark, location or scratch_folder(spark, "stream"))
    return _process_available_data(job, spark, data_dir, "network_log")


def stream_error_rates(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Compute hourly error rates and throttling counts from incoming captures."""
    job = ErrorRates(spark, location or scratch_folder(spark, "stream"))
    return _process_available_data(job, spark, data_dir, "network_log")


def stream_response_pairing(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Join the stream of month and match responses to the stream of response bodies."""
    job = ResponsePairing(spark, location or scratch_folder(spark, "stream"))
    return _process_available_data(
        job, spark, data_dir, "network_log", "response_bodies"
    ).drop("body")


def stream_new_matches(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Emit each new match in the incoming month payloads exactly once."""
    lookup_tables = read_tables(spark, data_dir, "captures", "season_matches")
    job = NewMatches(spark, location or scratch_folder(spark, "stream"), *lookup_tables)
    return _process_available_data(job, spark, data_dir, "response_bodies")


def stream_fixture_upsert(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Upsert incoming run outputs into the current fixtures table."""
    job = FixtureUpsert(spark, location or scratch_folder(spark, "stream"))
    return _process_available_data(job, spark, data_dir, "monthly_matches").select(
        "id", "starttime", "status", "home_score", "away_score", "run_id", "written_at"
    )


def stream_artifact_upsert(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Upsert each match's most recently fetched event document from incoming match pages."""
    job = ArtifactUpsert(spark, location or scratch_folder(spark, "stream"))
    return _process_available_data(job, spark, data_dir, "response_bodies")


def stream_run_progress(
    spark: SparkSession, data_dir: Source, *, location: str | None = None
) -> DataFrame:
    """Update saved, skipped and failed counts per run from incoming audit rows."""
    job = RunProgress(spark, location or scratch_folder(spark, "stream"))
    return _process_available_data(job, spark, data_dir, "scrape_runs")
