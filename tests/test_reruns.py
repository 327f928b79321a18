"""Test reruns against an externally modified store, with reused IDs and conflicting paths."""

import json
from pathlib import Path

import pytest

from pitchlake.plans import queries, summaries
from pitchlake.plans.events import save_events
from pitchlake.plans.matches import update_current_fixtures
from pitchlake.plans.run import Run
from pitchlake.sources.store import Store
from pitchlake.traffic.captures import CapturedTraffic
from tests import handmade
from tests.support import assert_same_rows


def add_match_capture(tables, match_id, events):
    page = handmade.match_page(
        match_id, handmade.match_data(*[handmade.event(1)] * events)
    )
    return tables.capture("events", match_id, (handmade.match_url(match_id), page))


def opened(spark, tables, tmp_path):
    tables.season("Cup", "9")
    input_dir = tables.write(tmp_path)
    return Store(spark, f"{input_dir}/store", input_dir), CapturedTraffic.read(
        spark, input_dir
    )


def test_fetches_only_missing_files_and_cleans_up_staging(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    names = {1: "Cup", 2: "Cup", 3: "é" * 130}
    paths = {
        match_id: tables.route(match_id, name=name) for match_id, name in names.items()
    }
    for match_id in paths:
        add_match_capture(tables, match_id, events=match_id)
    store, traffic = opened(spark, tables, tmp_path)
    external_file, deleted_file = (
        Path(store.documents, paths[match_id], "events.json") for match_id in (1, 2)
    )
    external_file.parent.mkdir(parents=True)
    external_file.write_text('{"matchId": 0}')
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    staged_before = set(checkpoint_dir.glob("*/stage-*"))

    first_result = save_events(store, traffic, Run())
    deleted_file.unlink()
    save_events(store, traffic, Run(run_id="second"))

    assert (first_result.saved, first_result.skipped) == (2, 1)
    assert set(checkpoint_dir.glob("*/stage-*")) == staged_before
    assert_same_rows(
        summaries.get_file_event_counts(store, "second"),
        [
            (1, paths[1], "skipped", 0),
            (2, paths[2], "saved", 2),
            (3, paths[3], "skipped", 3),
        ],
    )
    assert store.artifacts.adopt_files() == 0
    contents = dict(store.artifacts.objects().select("path", "content").collect())
    documents = (json.loads(contents[f"{path}/events.json"]) for path in paths.values())
    assert [document["matchId"] for document in documents] == [0, 2, 3]


def test_reusing_historical_run_id_does_not_duplicate_rows(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    tables.route(1)
    for run_id in ("a/b %41", "other"):
        tables.add(
            "scrape_runs",
            scrape_run_id=run_id,
            match_id=7,
            created_ts=handmade.STORED_AT,
        )
    store, traffic = opened(spark, tables, tmp_path)
    save_events(store, traffic, Run(run_id="a/b %41"))
    for audit_df in (store.table("scrape_runs"), store.merged_table("scrape_runs")):
        assert_same_rows(
            audit_df.select("scrape_run_id", "match_id"), [("a/b %41", 1), ("other", 7)]
        )


@pytest.mark.parametrize(
    "query, expected",
    [
        (queries.events_step, [("skipped", None), ("saved", 3), ("failed", None)]),
        (queries.events_force_refresh, [("saved", 3), ("saved", 3), ("failed", 3)]),
    ],
)
def test_path_conflict_resolves_to_highest_savable_match_id(
    spark, tmp_path, query, expected
):
    tables = handmade.InputTablesBuilder()
    tables.route(1)
    for match_id in (2, 3):
        tables.add(
            "season_matches",
            **{**tables.rows["season_matches"][0], "match_id": match_id},
        )
    add_match_capture(tables, 1, events=7)
    add_match_capture(tables, 2, events=3)
    store, _ = opened(spark, tables, tmp_path)
    result_df = query(spark, store.history, location=store.location).orderBy("match_id")
    assert result_df.select("status", "event_count").collect() == expected
    (file,) = Path(store.documents).rglob("events.json")
    assert json.loads(file.read_text())["matchId"] == 2


def test_parses_logs_only_for_requested_captures(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    capture_id, _ = (
        add_match_capture(tables, match_id, events=1) for match_id in (1, 2)
    )
    _, traffic = opened(spark, tables, tmp_path)
    pages_df = traffic.match_pages(
        traffic.captures.filter(f"capture_id = {capture_id}")
    )
    plan = pages_df._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("from_json") < plan.index("LeftSemi")
    assert_same_rows(pages_df, [(capture_id, handmade.match_url(1), "7.0")])


def test_current_fixtures_preserve_new_field_types(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    tables.fixture(3)
    new_fields = {
        "odds": 9007199254740993,
        "live": True,
        "tv": {"a": [1], "b": None},
        "gone": None,
    }
    payload = handmade.month_payload(
        {"id": 1, **new_fields}, {"id": 2, "odds": "7", "x": float("nan")}
    )
    tables.capture("matches", "9", (handmade.month_url("202501"), payload))
    store, _ = opened(spark, tables, tmp_path)
    assert_same_rows(
        queries.fixture_new_fields(spark, store.history, location=store.location),
        [
            (1, "odds", "number", None, 9007199254740993.0, None, None),
            (1, "live", "boolean", True, None, None, None),
            (1, "tv", "object", None, None, None, 2),
            (2, "odds", "string", None, None, "7", None),
            (3, None, None, None, None, None, None),
        ],
    )
    current_fixture = update_current_fixtures(store).filter("id = 1").first()
    assert current_fixture.new_fields["odds"].toPython() == new_fields["odds"]
