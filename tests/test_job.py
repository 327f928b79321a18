"""End-to-end tests of job results and stored output against a serial reference implementation."""

import json
from collections import Counter
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from pitchlake.cli import main
from pitchlake.plans import queries, summaries
from pitchlake.plans.events import save_events
from pitchlake.plans.job import STEPS, run_job
from pitchlake.plans.queries import DEFAULT_RUN, DEFAULT_RUN_TIME
from pitchlake.plans.run import STATUSES, Run
from pitchlake.plans.selection import matches_for_runs, select_matches
from pitchlake.sources.inputs import read_tables
from pitchlake.sources.store import MANAGED_TABLES, Store
from pitchlake.traffic.captures import CapturedTraffic
from tests import handmade
from tests.serial_job import SerialJob, event_count
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("scalable_writes")

RUN_ID = DEFAULT_RUN.run_id


@pytest.fixture(scope="module")
def finished(spark, mixed_folder, tmp_path_factory):
    """Run the job once without interruption and return its totals and store."""
    location = str(tmp_path_factory.mktemp("store"))
    totals = queries.full_run(spark, mixed_folder, location=location).collect()
    return totals, Store(spark, location, mixed_folder)


@pytest.fixture(scope="module")
def serial(mixed_folder):
    return SerialJob(mixed_folder).run(RUN_ID, DEFAULT_RUN_TIME)


def expected_tournament_totals(job):
    for name in {row["tournament_name"] for row in job.seasons}:
        seasons = [row for row in job.seasons if row["tournament_name"] == name]
        season_ids = {row["id"] for row in seasons}
        routes = [row for row in job.routes if row["season_id"] in season_ids]
        matches = {(row["match_id"], row["match_path"]) for row in routes}
        status_counts = Counter(job.statuses[match] for match in matches)
        rows_written = (
            sum(row["run_id"] == RUN_ID for row in rows) for rows in (seasons, routes)
        )
        yield name, len(season_ids), *rows_written, *(
            status_counts[status] for status in STATUSES
        )


def read_artifact_files(store):
    root = Path(store.artifacts.files)
    return {
        str(path.parent.relative_to(root)): path.read_text("ascii")
        for path in root.rglob("*")
        if path.is_file()
    }


def snapshot_store(store):
    tables = {
        name: sorted(map(repr, store.merged_table(name).collect()))
        for name in (*MANAGED_TABLES, "scrape_runs", "match_outcomes")
    }
    artifact_versions = sorted(map(repr, store.artifacts.versions().collect()))
    return tables, artifact_versions, read_artifact_files(store)


def test_full_run_matches_the_serial_job(finished, serial):
    assert_same_rows(finished[0], expected_tournament_totals(serial))


def test_documents_are_written_as_complete_ascii_files_within_store(finished, serial):
    store = finished[1]
    written = {
        path: json.loads(text) for path, text in read_artifact_files(store).items()
    }
    written["../up/s3/202503/28"] = written.pop("%~../up/s3/202503/28")
    assert written == serial.documents
    assert (
        written["Cup/9/202502/1"]["matchCentreData"]["home"]["name"] == "N'Golé Town 😀"
    )

    objects = dict(store.artifacts.objects().select("path", "content").collect())
    assert set(objects) == serial.paths
    assert all(
        json.loads(objects[f"{path}/events.json"]) == written[path] for path in written
    )


def test_fixtures_preserve_extra_fields_and_capture_order(finished, serial):
    new_df = finished[1].merged_table("monthly_matches").filter(f"run_id = '{RUN_ID}'")
    extra_fields = {
        row.key
        for row in new_df.selectExpr("explode(new_fields)").select("key").collect()
    }
    assert "coverage" in extra_fields and not {"incidents", "bets"} & {
        *extra_fields,
        *new_df.columns,
    }
    assert (
        new_df.filter("id IS NULL AND to_json(new_fields.coverage) = '2'").count() >= 1
    )
    expected = [row["id"] for row in serial.fixtures if row["run_id"] == RUN_ID]
    assert sorted(new_df.select("pos", "id").collect()) == list(enumerate(expected))


def test_outcomes_and_reports_are_recorded(spark, mixed_folder, finished, serial):
    store = finished[1]
    reasons = queries.run_outcome_reasons(
        spark, mixed_folder, location=store.location
    ).collect()
    assert {(row.unit, row.reason) for row in reasons if row.status == "failed"} == {
        *(("tournament", reason) for reason in ("no_response", "no_body")),
        *(("tournament", reason) for reason in ("no_select", "bad_option")),
        *(("month", reason) for reason in ("no_body", "bad_json")),
        *(
            ("match", reason)
            for reason in ("bad_start", "no_capture", "no_response", "no_body")
        ),
        *(("match", reason) for reason in ("no_id", "no_script", "bad_payload")),
    }
    expected_counts = Counter(serial.statuses.values())
    events_report = run_job(
        store, CapturedTraffic.read(spark, mixed_folder), DEFAULT_RUN
    )[-1]
    assert {
        status: getattr(events_report, status) for status in STATUSES
    } == expected_counts
    match_counts = [
        Counter({row.status: row["items"]}) for row in reasons if row.unit == "match"
    ]
    assert sum(match_counts, Counter()) == expected_counts
    assert events_report.seconds > 0


def test_every_failure_is_logged_once_with_its_reason_and_capture(
    spark, odd_folder, tmp_path
):
    captures = {
        (row["step"], row.get(key_col)): row
        for row in handmade.build_edge_case_tables().rows["captures"]
        for key_col in ("tournament_name", "season_id", "match_id")
    }
    tournaments = {
        "bad option": "bad_option",
        "empty page": "no_select",
        "no log": "no_response",
    }
    months = {"9/202504": "bad_json", "9b/202502": "no_body"}
    matches = {3: "no_script", 5: "no_body", 9: "no_response"}
    failures_with_capture = [
        *(
            ("seasons", name, None, reason, name)
            for name, reason in tournaments.items()
        ),
        *(
            ("matches", item, None, reason, item.split("/")[0])
            for item, reason in months.items()
        ),
        *(
            ("events", f"Cup/9/202502/{n}", n, reason, n)
            for n, reason in matches.items()
        ),
    ]
    expected = [
        *(
            (*row, captures[row[0], key]["capture_id"])
            for *row, key in failures_with_capture
        ),
        *(("events", f"Cup/9/202502/{n}", n, "bad_start", None) for n in (6, 7, 8, 10)),
        *(
            ("events", f"Cup/9/{date}/None", None, "no_id", None)
            for date in (202502, 202503)
        ),
        ("events", "bare/202501/23", 23, "no_capture", None),
        ("events", "Cup/9b/202501/24", 24, "no_capture", None),
    ]
    for _ in ("first", "again"):
        failures_df = queries.run_failure_log(spark, odd_folder, location=str(tmp_path))
        assert_same_rows(failures_df, expected)


def test_filtered_runs_affect_only_selected_match_season_or_tournament(
    spark, odd_folder, tmp_path
):
    job, expected = SerialJob(odd_folder), []
    runs = {"run-match": {"match": 1}, "run-season": {"season": "10"}, "run-all": {}}
    for run_id, filters in runs.items():
        job.run(
            run_id, DEFAULT_RUN_TIME, force=bool(filters), tournament="Cup", **filters
        )
        run_routes = (row for row in job.routes if row["run_id"] == run_id)
        rows_written = Counter(
            (row["match_id"], row["match_path"]) for row in run_routes
        )
        for key in rows_written.keys() | job.statuses.keys():
            status = job.statuses.get(key)
            num_events = (
                event_count(job.documents[key[1]]) if status == "saved" else None
            )
            expected.append((run_id, *key, rows_written[key], status, num_events))
    result_df = queries.filtered_full_run(
        spark,
        odd_folder,
        tournament="Cup",
        season="10",
        match="1",
        location=str(tmp_path),
    )
    assert_same_rows(result_df, expected)
    store = Store(spark, str(tmp_path))
    assert read_artifact_files(store).keys() == job.documents.keys()
    assert_same_rows(
        store.table("scrape_runs").select("tournaments").distinct(), [("Cup",)]
    )


def test_restarted_run_matches_uninterrupted_run(
    spark, mixed_folder, finished, serial, tmp_path, caplog
):
    totals_df = queries.restart_after_stop(spark, mixed_folder, location=str(tmp_path))
    assert sum("PlannedStop" in message for message in caplog.messages) == 2
    assert snapshot_store(Store(spark, str(tmp_path), mixed_folder)) == snapshot_store(
        finished[1]
    )

    expected = []
    for season_id in {row["season_id"] for row in serial.routes}:
        routes = [row for row in serial.routes if row["season_id"] == season_id]
        ids = {row["match_id"] for row in routes} - {None}
        new_routes = sum(row["run_id"] == RUN_ID for row in routes)
        new_fixtures = sum(
            row["run_id"] == RUN_ID and row["id"] in ids for row in serial.fixtures
        )
        document_paths = {
            f"{row['match_path']}/events.json" for row in routes
        } & serial.paths
        expected.append(
            (season_id, len(routes), new_routes, new_fixtures, len(document_paths))
        )
    assert_same_rows(totals_df, expected)


def test_steps_are_idempotent_for_same_run_id(spark, mixed_folder, finished):
    store = finished[1]
    traffic = CapturedTraffic.read(spark, mixed_folder)
    before = snapshot_store(store)
    reports = [step(store, traffic, DEFAULT_RUN) for step in STEPS.values()]
    assert reports[-1].saved > 0 and reports[-1].rows_written == 0
    assert snapshot_store(store) == before


def test_force_refresh_seasons_cascades_downstream(spark, odd_folder):
    expected = SerialJob(odd_folder).run(RUN_ID, DEFAULT_RUN_TIME, force=True)
    assert_same_rows(
        queries.forced_full_run(spark, odd_folder), expected_tournament_totals(expected)
    )


def test_initial_load_populates_store_and_rerun_writes_no_new_data(
    spark, odd_folder, tmp_path
):
    job = SerialJob(odd_folder, history=False).run(RUN_ID, DEFAULT_RUN_TIME)
    event_counts = {
        path: event_count(document) for path, document in job.documents.items()
    }
    expected = [
        (match_id, path, job.starts().get(match_id), status, event_counts.get(path))
        for (match_id, path), status in job.statuses.items()
    ]
    result_df = queries.first_run_empty_store(spark, odd_folder, location=str(tmp_path))
    assert_same_rows(result_df, expected)

    path_args = ["--store", str(tmp_path), "--captures", odd_folder]
    main(
        [
            "run",
            *path_args,
            "--run-id",
            "again",
            "--as-of",
            DEFAULT_RUN_TIME.isoformat(),
        ]
    )
    written_tables = {path.parent.name for path in tmp_path.glob("raw/*/*run_id=again")}
    assert "scrape_runs" in written_tables and not written_tables & set(MANAGED_TABLES)
    assert summaries.list_written_items(Store(spark, str(tmp_path)), "again").isEmpty()


def test_successive_runs_write_incrementally(spark, odd_folder):
    cutoff = datetime(2025, 3, 8)
    job = (
        SerialJob(odd_folder)
        .run("run-a", cutoff, before=cutoff)
        .run("run-b", DEFAULT_RUN_TIME)
    )
    assert len({item[:2] for item in job.items}) == 6
    assert_same_rows(queries.successive_runs(spark, odd_folder), job.items)


def test_force_refresh_overwrites_document_only_if_new_version_parses(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    tables.season("Cup", "9")
    paths = [tables.route(match_id) for match_id in (1, 2)]
    # A third match shares the first match's path; the document with the higher match ID is written.
    tables.add("season_matches", **{**tables.rows["season_matches"][0], "match_id": 0})
    for match_id in (0, 1, 2):
        url = handmade.match_url(match_id)
        updated_page = handmade.match_page(match_id, {"score": "new"})
        tables.capture(
            "events", match_id, (url, handmade.match_page(match_id, {"score": "old"}))
        )
        # Deliberately truncate the updated page for match 2.
        response_body = updated_page[:-40] if match_id == 2 else updated_page
        tables.capture("events", match_id, (url, response_body), at=handmade.LATE)
    folder = tables.write(tmp_path)
    store = Store(spark, f"{folder}/a store", folder)
    traffic = CapturedTraffic.read(spark, folder)

    save_events(store, traffic, Run(captured_before=handmade.LATE))
    report = save_events(store, traffic, Run(force_refresh_events=True))

    assert (report.saved, report.failed) == (2, 1)
    files = read_artifact_files(store)
    leading_values = {
        path: tuple(json.loads(text).values())[:2] for path, text in files.items()
    }
    assert leading_values == {
        paths[0]: (1, {"score": "new"}),
        paths[1]: (2, {"score": "old"}),
    }
    current_df = store.artifacts.objects().select("path", "content")
    assert_same_rows(
        current_df, [(f"{path}/events.json", text) for path, text in files.items()]
    )


def test_single_run_selection_matches_settings_table_selection(spark, odd_folder):
    settings_df, *tables = read_tables(
        spark, odd_folder, "run_settings", "season_matches", "seasons"
    )
    expected = matches_for_runs(settings_df, *tables).collect()
    for row in settings_df.filter("tournament_name IS NOT NULL").collect():
        run = Run(
            tournament=row.tournament_name,
            season=row.season_filter,
            match=row.match_filter,
            start_date=row.start_date,
            end_date=row.end_date,
        )
        selected_df = select_matches(*tables, run).drop("tournament_name").distinct()
        assert_same_rows(
            selected_df, [match[1:] for match in expected if match.run_id == row.run_id]
        )


def test_run_ids_and_force_refresh_cascade():
    assert Run().run_id != Run().run_id
    assert Run(run_id="0123456789").short_id == "01234567"
    cascade = {
        "seasons": (True, True),
        "matches": (True, True),
        "events": (False, True),
    }
    for step, expected in cascade.items():
        run = replace(Run(), **{f"force_refresh_{step}": True})
        assert (run.force_matches, run.force_events) == expected
