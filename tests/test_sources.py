"""Test the store, upsert tables, log file ingestion, the warehouse and staging."""

import json
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.errors import AnalysisException

from pitchlake import workspace
from pitchlake.cli import main
from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources import files
from pitchlake.sources.locations import Location
from pitchlake.sources.logfiles import load_log_files
from pitchlake.sources.store import Store
from pitchlake.sources.tables import create_small_table, write_table
from pitchlake.sources.upsert import UpsertTable
from tests.support import assert_same_rows, settings, written_plans


def seasons(spark, *pairs):
    rows = [
        {"id": key, "run_id": run_id, "tournament_name": "Coupe d'Été"}
        for key, run_id in pairs
    ]
    return create_small_table(spark, rows, TABLE_SCHEMAS["seasons"])


def test_write_overwrites_only_matching_run_partitions(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    assert store.table("seasons").columns == seasons(spark).columns
    assert (
        store.write_runs(
            "seasons", seasons(spark, ("a", "007"), ("b", "7"), ("c", "7"))
        )
        == 3
    )
    assert store.write("seasons", seasons(spark, ("d", "7"))) == 1
    assert store.write("seasons", seasons(spark)) == 0
    assert_same_rows(
        store.table("seasons").select("id", "run_id"), [("a", "007"), ("d", "7")]
    )
    assert (tmp_path / "raw/seasons/run_id=007").is_dir()
    assert all(
        "run_id=007" in file for file in store.run_rows("seasons", "007").inputFiles()
    )


def test_write_runs_creates_one_file_per_new_run_and_preserves_types(spark, tmp_path):
    df = spark.range(300).selectExpr(
        "id",
        "if(id % 2 = 0, named_struct('name', 'Été', 'capacity', int(id)), NULL) AS venue",
        "timestamp_ntz'1500-03-09 02:30:00.000001' AS written_at",
        """if(id % 5 = 0, NULL, map('tv', parse_json('[1, "a"]'), 'no', NULL)) AS new_fields""",
        "concat('0', id % 3) AS run_id",
    )
    bulk_store = Store(spark, f"{tmp_path}/many")
    baseline_store = Store(spark, f"{tmp_path}/plain")
    baseline_store.write("monthly_matches", df)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
            assert bulk_store.write_runs("monthly_matches", df) == 300
    tables = (
        store.merged_table("monthly_matches") for store in (bulk_store, baseline_store)
    )
    assert_same_rows(*(table.selectExpr("to_json(struct(*))") for table in tables))
    partition_dirs = [
        file.parent.name for file in (tmp_path / "many").rglob("*") if file.is_file()
    ]
    assert sorted(partition_dirs) == ["run_id=00", "run_id=01", "run_id=02"]


def test_new_and_existing_runs_are_written_atomically(spark, tmp_path):
    store = Store(spark, f"{tmp_path}/a 100% store")
    special_run_id = "".join(map(chr, range(1, 128))) + "é"
    initial_df = seasons(spark, ("a", "1"), ("b", ""), ("c", special_run_id))
    store.write_runs("seasons", initial_df)
    assert store.run_rows("seasons", special_run_id).count() == 1
    updates_df = seasons(spark, ("d", ""), ("e", special_run_id), ("f", "2"))
    with patch.object(store, "_replace", side_effect=OSError), pytest.raises(OSError):
        store.write_runs("seasons", updates_df)
    assert_same_rows(store.table("seasons"), initial_df)
    assert store.write_runs("seasons", updates_df) == 3
    assert_same_rows(
        store.table("seasons"), updates_df.union(seasons(spark, ("a", "1")))
    )


def test_missing_history_path_raises_error(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path), history=f"{tmp_path}/nowhere")


def test_accepts_arbitrary_strings_as_run_ids(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    df = seasons(
        spark,
        *(("a", run_id) for run_id in ("", "../x", "a=b %41*", "2025-01-01", "1e3")),
    )
    store.write_runs("seasons", df)
    assert_same_rows(store.merged_table("seasons"), df)
    assert all(
        store.run_rows("seasons", row.run_id).collect() == [row] for row in df.collect()
    )


def test_merges_schemas_across_runs(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    store.write("monthly_matches", spark.sql("SELECT 1L id, 5 attendance, '01' run_id"))
    store.write(
        "monthly_matches", spark.sql("SELECT 2L id, 'full' `tv.cover`, '02' run_id")
    )
    merged_df = store.merged_table("monthly_matches")
    assert_same_rows(
        merged_df.select("run_id", "attendance", "note", "`tv.cover`"),
        [("01", 5, None, None), ("02", None, None, "full")],
    )


def test_sql_queries_reflect_writes_and_bind_parameters(spark, tmp_path, capsys):
    store = Store(spark, str(tmp_path))
    query = "SELECT id FROM seasons WHERE tournament_name = :name"
    assert store.first(query, name="Coupe d'Été") is None
    store.write("seasons", seasons(spark, ("s1", "1")))
    assert store.first(query, name="Coupe d'Été") == ("s1",)
    # This sample SQL injection string is bound as a literal, so it matches no tournament.
    assert store.first(query, name="' OR '' = '") is None
    main(["sql", query, "--store", str(tmp_path), "--param", "name=Coupe d'Été"])
    assert "s1" in capsys.readouterr().out


def test_adopting_external_files_is_idempotent(spark, tmp_path, capsys):
    match_dir = tmp_path / "a 100% root" / "Coupe d'Été %41/9/202501/5"
    match_dir.mkdir(parents=True)
    for name in ("events.json", "events.json.bak"):
        (match_dir / name).write_text('{"matchId": 5}')
    root = str(match_dir.parents[3])
    for expected in (1, 0):
        main(["adopt", "--store", root, "--documents", root])
        assert json.loads(capsys.readouterr().out) == {"adopted": expected}
    objects_df = (
        Store(spark, root, documents=root).artifacts.objects().select("path", "content")
    )
    assert_same_rows(
        objects_df, [("Coupe d'Été %41/9/202501/5/events.json", '{"matchId": 5}')]
    )


def test_files_round_trip_through_filesystem_uri():
    client = files._FileSystemClient(Location("mock:///a root"))
    paths = ["Été 100%/1", "../1", "/1", "%~../1", "%+/1", "a\0/1", f"{'é' * 300}/1"]
    client.each(client.put, paths, pa.array(paths))
    client.each(client.put_new, paths, pa.array(["later"] * len(paths)))
    entries = client.children("")
    for entry in entries:
        assert all(0 < len(name.encode()) <= 255 for name in entry["place"].split("/"))
        entries += client.children(entry["place"]) if entry["is_folder"] else []
    assert sorted(
        entry["path"] for entry in entries if not entry["is_folder"]
    ) == sorted(paths)
    assert client.each(client.get, paths) == paths


def test_location_uses_hadoop_s3a_config(monkeypatch):
    # The credentials and endpoint are dummy test values.
    hadoop_conf = {
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.lake.access.key": "own",
        "fs.s3a.secret.key": "hidden",
        "fs.s3a.endpoint": "objects.example:9000",
        "fs.s3a.connection.ssl.enabled": "false",
    }
    monkeypatch.setattr("pyarrow.fs.S3FileSystem", dict, raising=False)
    location = Location.configured("s3a://lake/a store", hadoop_conf.get)
    endpoint = {"endpoint_override": "objects.example:9000", "scheme": "http"}
    credentials = {"access_key": "own", "secret_key": "hidden"}
    assert location.connect() == (credentials | endpoint, "lake/a store")
    assert "hidden" not in repr(location)


def test_upsert_keeps_latest_version_after_compaction(spark, tmp_path):
    schema = "id int, version int, value string"
    table = UpsertTable(
        spark, str(tmp_path), schema, ["id"], ["version"], compact_every=2
    )

    def create_batch(*rows):
        return create_small_table(
            spark, [dict(zip(table.read().columns, row)) for row in rows], schema
        )

    table.upsert_batch(create_batch((1, 1, "a"), (1, 2, None), (2, 1, "b")), 0)
    table.upsert_batch(create_batch((1, 1, "late"), (2, 1, "b")), 1)
    updates_df = create_batch((1, 2, None), (2, 3, "c"), (3, 0, "d"))
    assert_same_rows(table.changes(updates_df), [(2, 3, "c"), (3, 0, "d")])
    table.upsert_batch(updates_df, 2)
    assert_same_rows(table.read(), updates_df)
    assert all("generation=1" in file for file in table.read().inputFiles())


def test_log_files_are_validated_and_quarantined(spark, tmp_path):
    # Synthetic entries, most of them intentionally invalid.
    valid_message = '{"message": {"method": "m", "params": {"text": "é \\" \u2028"}}}'
    entries = [
        (1, valid_message, "ok"),
        (2, valid_message, "unknown_capture"),
        (2, '{"message": {"params": {}}}', "no_method"),
        (2, '{"message": {"params": []}}', "no_params"),
        (2, "7", "no_params"),
        (2, valid_message[:-1], "bad_json"),
    ]
    lines = [
        json.dumps(
            {"capture_id": capture_id, "pos": pos, "run_id": "r", "message": message}
        )
        for pos, (capture_id, message, _) in enumerate(entries)
    ]
    (tmp_path / "log.json").write_text("\n".join([*lines, lines[0], "{half a line"]))
    captures_df = spark.sql("SELECT 1L AS capture_id")

    result = load_log_files(f"{tmp_path}/log.json", captures_df, f"{tmp_path}/out")

    assert_same_rows(result.log.select("message", "copies"), [(valid_message, 2)])
    expected_quarantine = [entry[1:] for entry in entries[1:]] + [
        ("{half a line", "bad_line")
    ]
    assert_same_rows(
        result.quarantine.select("message", "verdict"), expected_quarantine
    )
    assert (
        sum(row.entries + row.repeats for row in result.summary().collect())
        == len(lines) + 2
    )


def test_log_messages_are_shuffled_once_regardless_of_capture_count(spark, tmp_path):
    # Synthetic entries; the last two have no matching capture.
    message = '{"message": {"method": "m", "params": {}}}'
    entries = [
        {"capture_id": key, "pos": 0, "message": message} for key in (1, 1, -1, None)
    ]
    log_df = create_small_table(spark, entries, TABLE_SCHEMAS["network_log"])
    log_df.write.json(f"{tmp_path}/files", compression="gzip")
    captures_df = spark.range(100_000).toDF("capture_id")

    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "64k"}
    ), written_plans() as plans:
        result = load_log_files(f"{tmp_path}/files", captures_df, f"{tmp_path}/out")

    assert "BroadcastHashJoin" in plans[-1] and "SortMergeJoin" not in plans[-1]
    assert_same_rows(
        result.log.select("capture_id", "message", "copies"), [(1, message, 2)]
    )
    expected_quarantine = [(-1, "unknown_capture"), (None, "unknown_capture")]
    assert_same_rows(
        result.quarantine.select("capture_id", "verdict"), expected_quarantine
    )


def test_staging_uses_checkpoint_dir_and_releases_only_staged_tables(spark, tmp_path):
    with settings(spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}):
        with settings(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            staged_df = workspace.stage(spark.range(3))
    saved_df = write_table(staged_df, f"{tmp_path}/kept")
    staged_files = [
        Path(file.removeprefix("file://")) for file in staged_df.inputFiles()
    ]
    assert all(file.is_relative_to(tmp_path) for file in staged_files)
    workspace.release_staged(staged_df)
    workspace.release_staged(saved_df)
    assert not any(file.exists() for file in staged_files) and saved_df.count() == 3
    with pytest.raises(AnalysisException):
        write_table(saved_df, f"{tmp_path}/kept")
