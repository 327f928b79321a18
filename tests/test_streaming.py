"""Streaming results match batch results despite out-of-order data, restarts and a batch replay."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.inputs import read_tables
from pitchlake.sources.tables import create_small_table
from pitchlake.specifications import load_specification
from pitchlake.streaming.batches import arriving
from pitchlake.streaming.ledger import SegmentedStateStore, TickRanges
from pitchlake.streaming.matches import (
    ArtifactUpsert,
    FixtureUpsert,
    NewMatches,
    RunProgress,
)
from pitchlake.streaming.traffic import ErrorRates, LogIngest, ResponsePairing
from tests.support import assert_same_rows, run_duckdb_query

JOBS = {
    "stream_log_ingest": (LogIngest, ["network_log"]),
    "stream_error_rates": (ErrorRates, ["network_log"]),
    "stream_response_pairing": (ResponsePairing, ["network_log", "response_bodies"]),
    "stream_new_matches": (NewMatches, ["response_bodies"]),
    "stream_fixture_upsert": (FixtureUpsert, ["monthly_matches"]),
    "stream_artifact_upsert": (ArtifactUpsert, ["response_bodies"]),
    "stream_run_progress": (RunProgress, ["scrape_runs"]),
}


def deliver_batch(source_path: str, input_dir: Path, part: int) -> None:
    """Write a random half of a table to the input directory to spread duplicates across batches."""
    table = pq.read_table(source_path)
    shuffled_indices = random.Random(input_dir.name).sample(
        range(len(table)), len(table)
    )
    input_dir.mkdir(exist_ok=True)
    pq.write_table(table.take(shuffled_indices[part::2]), input_dir / f"{part}.parquet")


@pytest.mark.parametrize("name", JOBS)
def test_matches_batch_after_restart_and_replay(
    spark, odd_folder, tmp_path, monkeypatch, name
):
    job_class, tables = JOBS[name]
    job_dir = f"{tmp_path}/job"
    static_dfs = read_tables(spark, odd_folder, "captures", "season_matches")

    def run(part=None):
        for table in tables if part is not None else []:
            deliver_batch(f"{odd_folder}/{table}.parquet", tmp_path / table, part)
        job = job_class(
            spark, job_dir, *(static_dfs if job_class is NewMatches else [])
        )
        job.start(
            *(arriving(spark, f"{tmp_path}/{t}", t) for t in tables)
        ).awaitTermination()
        return job

    def fail_before_commit(job, batch_df, batch_id, original_process=job_class.process):
        original_process(job, batch_df, batch_id)
        raise RuntimeError("stopped after writing")

    run(part=0)
    with monkeypatch.context() as patch:
        patch.setattr(job_class, "process", fail_before_commit)
        with pytest.raises(StreamingQueryException, match="stopped after writing"):
            run(part=1)
    job = run()

    columns, expected_rows = run_duckdb_query(
        odd_folder, load_specification(f"streaming/{name}")
    )
    assert expected_rows
    assert_same_rows(job.read().select(columns), expected_rows)
    if job_class is LogIngest:
        assert job.quarantine.read().count() == 4
    if job_class is ArtifactUpsert:
        files = Path(job_dir).glob("artifacts/*/events.json")
        written_artifacts = [
            (int(file.parent.name), file.read_text("ascii")) for file in files
        ]
        assert_same_rows(
            written_artifacts, job.documents.read().select("match_id", "content")
        )
        verdicts = {row.verdict for row in job.quarantine.read().collect()}
        assert verdicts == {"no_script", "bad_payload", "no_match_id"}


def count_scanned_rows(df) -> int:
    """Return the Parquet scan's output row count after statistics-based data skipping."""
    df.collect()
    scan = df._jdf.queryExecution().executedPlan().collectLeaves().head()
    return scan.metrics().apply("numOutputRows").value()


def test_batch_with_late_rows_scans_few_pages_as_state_grows(spark, tmp_path):
    store = SegmentedStateStore(spark, str(tmp_path), "id bigint", tick="id")
    id_span = 20_000
    scan_counts = []
    for batch_id in range(17):
        # Each batch has its own range of even IDs, plus a late odd ID and an old duplicate.
        late_df = spark.sql(f"VALUES {2 * batch_id + 1}L, {batch_id * id_span // 2}L")
        batch_df = spark.range(batch_id * id_span, (batch_id + 1) * id_span, 2).union(
            late_df
        )
        if batch_id in (3, 15):
            scan_counts.append(
                count_scanned_rows(store.before(batch_id, TickRanges(batch_df, "id")))
            )
        assert store.append_new(batch_df, ["id"], batch_id).count() == id_span // 2 + 1
    # At 30,000 and 150,000 rows: one page for the duplicate, plus one per active segment (3 and 6).
    assert 0 < scan_counts[0] <= 4 * 256 and 0 < scan_counts[1] <= 7 * 256
    assert (
        store.read().count()
        == store.read().distinct().count()
        == 17 * (id_span // 2 + 1)
    )
    segments = {Path(file).parent.name for file in store.read().inputFiles()}
    assert segments == {"batches=0-15", "batches=16-16"}


def test_run_progress_tracks_match_from_skipped_to_saved(spark, tmp_path):
    job = RunProgress(spark, str(tmp_path))
    counts = []
    for batch_id, outcome in enumerate([None, False, None, True, False, True]):
        row = {"scrape_run_id": "r", "is_scrapped": outcome}
        job.process(
            create_small_table(spark, [row], TABLE_SCHEMAS["scrape_runs"]), batch_id
        )
        counts.append(job.read().first()[1:4])
    assert counts == [(0, 1, 0), (0, 0, 1), (0, 0, 1), (1, 0, 0), (1, 0, 0), (1, 0, 0)]
