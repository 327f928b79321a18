"""Test the CLI commands that load log files, run the job, and list and run built-in queries."""

import json

import pytest

from pitchlake.catalog import get_all_queries
from pitchlake.cli import main
from tests import handmade
from tests.support import assert_same_rows


def test_list_prints_all_query_names(capsys):
    main(["list"])
    assert get_all_queries().keys() <= set(capsys.readouterr().out.split())


def test_streaming_query_resumes_from_checkpoint(spark, odd_folder, tmp_path):
    command = [
        "query",
        "stream_fixture_upsert",
        "--data",
        odd_folder,
        "--location",
        str(tmp_path),
    ]
    for output in ("first", "second"):
        main([*command, "--output", f"{tmp_path}/{output}"])
    assert_same_rows(
        *(spark.read.parquet(f"{tmp_path}/{name}") for name in ("first", "second"))
    )
    assert [path.name for path in tmp_path.glob("checkpoint/commits/[0-9]*")] == ["0"]


def test_stateless_query_rejects_location_option(odd_folder):
    with pytest.raises(SystemExit, match="no --location"):
        main(["query", "run_options", "--data", odd_folder, "--location", "unused"])


def test_load_run_and_query_end_to_end(spark, tmp_path):
    builder = handmade.InputTablesBuilder()
    payload = handmade.month_payload(*({"id": n, "status": "finished"} for n in (1, 2)))
    page = handmade.match_page(
        1, handmade.match_data(handmade.event(7), handmade.event(8))
    )
    builder.capture(
        "seasons", "Cup", (handmade.season_url(), handmade.season_page(s1=2024))
    )
    builder.capture("matches", "s1", (handmade.month_url("202502"), payload))
    builder.capture("events", 1, (handmade.match_url(1), page))
    builder.season("Old Cup", "s0")
    lines = [*map(json.dumps, builder.rows.pop("network_log")), "{half a line"]
    (tmp_path / "log.json").write_text("\n".join(lines))
    folder = builder.write(tmp_path)
    store = f"{tmp_path}/store"

    main(["load", f"{folder}/log.json", "--captures", folder, "--store", store])
    main(["run", "--loaded-log", "--captures", folder, "--store", store])

    def run_query(name, *options):
        output = f"{folder}/{name}{len(options)}"
        main(["query", name, "--data", store, "--output", output, *options])
        return spark.read.parquet(output)

    new_season = ("Cup", "s1", 2, 2, 1, 0.5)
    old_season = ("Old Cup", "s0", 0, 0, 0, None)
    assert_same_rows(run_query("season_coverage"), [new_season])
    assert_same_rows(
        run_query("season_coverage", "--history", folder), [new_season, old_season]
    )
    assert_same_rows(
        run_query("match_events_table").select("match_id", "event_id"), [(1, 7), (1, 8)]
    )
    assert run_query("data_responses").count() == 3
    assert_same_rows(run_query("pending_matches"), [("s1", 2, "Cup/s1/202502/2", 1, 1)])
    assert run_query("stream_log_ingest").count() == 3
    assert run_query("stream_run_progress").count() == 1
