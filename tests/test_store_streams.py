"""Test streaming reads from store tables as new runs are written."""

from datetime import datetime

from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.store import Store
from pitchlake.sources.tables import create_small_table
from pitchlake.streaming.queries import stream_fixture_upsert


def save_fixtures(
    store: Store, run_id: str, day: int, statuses: dict[int, str]
) -> None:
    run_metadata = {"run_id": run_id, "written_at": datetime(2025, 3, day)}
    rows = [
        {**run_metadata, "id": n, "pos": n, "status": status}
        for n, status in statuses.items()
    ]
    store.write(
        "monthly_matches",
        create_small_table(store.spark, rows, TABLE_SCHEMAS["monthly_matches"]),
    )


def test_stream_reads_new_and_historical_runs(spark, tmp_path):
    history_store = Store(spark, f"{tmp_path}/old")
    save_fixtures(history_store, "007", 1, {1: "scheduled", 2: "scheduled"})
    store = Store(spark, f"{tmp_path}/store", history=history_store.location)

    def run_stream(source, name):
        fixtures_df = stream_fixture_upsert(
            spark, source, location=f"{tmp_path}/{name}"
        )
        return sorted(fixtures_df.select("id", "status", "run_id").collect())

    first_row = (1, "scheduled", "007")
    second_row = (2, "scheduled", "007")
    assert run_stream(history_store.location, "by_location") == [first_row, second_row]
    assert run_stream(store, "stream") == [first_row, second_row]
    special_run_id = "a/b + 5%=c"
    save_fixtures(store, special_run_id, 2, {2: "finished"})
    save_fixtures(store, "", 3, {3: "live"})
    assert run_stream(store, "stream") == [
        first_row,
        (2, "finished", special_run_id),
        (3, "live", ""),
    ]
