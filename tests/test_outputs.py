"""Test job side outputs: quarantine tables, refresh lists and dynamic tables."""

import json
from decimal import Decimal

from pitchlake.analytics.queries import match_events_table
from pitchlake.extract.dynamic import expand_variant_map
from pitchlake.extract.queries import (
    month_payload_dynamic_table,
    month_payload_strict_check,
)
from pitchlake.reports.queries import artifact_validation
from pitchlake.sources.inputs import read_tables
from pitchlake.sources.queries import compact_fixtures
from pitchlake.sources.tables import create_small_table
from pitchlake.traffic.entries import expand_params
from pitchlake.traffic.queries import netlog_flatten, url_substring_lookup
from pitchlake.traffic.responses import join_response_bodies
from tests import handmade
from tests.support import assert_same_rows, run_duckdb_query, sample_folder


def run_with_side_output(spark, query, folder, tmp_path, table_name):
    result_df = query(spark, folder, location=f"{tmp_path}/out")
    return result_df, spark.read.parquet(f"{tmp_path}/out/table={table_name}")


def test_flatten_preserves_params_and_quarantines_malformed_entries(
    spark, odd_folder, tmp_path
):
    _, malformed_df = run_with_side_output(
        spark, netlog_flatten, odd_folder, tmp_path, "unreadable"
    )
    assert (
        malformed_df.count() == 4
        and malformed_df.filter("message = '[1]'").count() == 1
    )
    entries_df = spark.read.parquet(f"{tmp_path}/out/table=entries")
    wide_df = expand_params(entries_df, ["encodedDataLength", "level"]).filter(
        "encodedDataLength = '5'"
    )
    assert_same_rows(wide_df.select("request_id", "level"), [("r", "INFO")])


def test_response_lookup_by_url_returns_bodies(spark, odd_folder):
    tables = read_tables(spark, odd_folder, "network_log", "response_bodies")
    urls = [
        handmade.match_url(92),
        handmade.month_url("202505"),
        handmade.match_url(94),
    ]
    urls_df = create_small_table(spark, [{"url": url} for url in urls], "url string")
    result_df = (
        join_response_bodies(*tables, urls=urls_df, keep_text=True)
        .select("url", "body")
        .distinct()
    )
    assert_same_rows(result_df, zip(urls, ["logged", '{"tournaments": []}']))
    assert join_response_bodies(*tables, method="Network.other").isEmpty()


def test_strict_check_quarantines_raw_bodies(spark, odd_folder, tmp_path):
    result_df, quarantine_df = run_with_side_output(
        spark, month_payload_strict_check, odd_folder, tmp_path, "quarantine"
    )
    assert_same_rows(quarantine_df.drop("body"), result_df.filter("verdict != 'ok'"))
    assert (
        quarantine_df.filter("verdict = 'no_tournaments'").first().body
        == '{"tournaments": []}'
    )


def test_validation_lists_invalid_artifacts_for_refresh(spark, odd_folder, tmp_path):
    result_df, refresh_df = run_with_side_output(
        spark, artifact_validation, odd_folder, tmp_path, "refresh"
    )
    assert_same_rows(
        refresh_df.select("path"), result_df.filter("verdict != 'ok'").select("path")
    )


def test_event_table_quarantines_unreadable_documents(spark, odd_folder, tmp_path):
    _, quarantine_df = run_with_side_output(
        spark, match_events_table, odd_folder, tmp_path, "quarantine"
    )
    expected = [
        (f"Cup/9/202502/{match_id}/events.json",) for match_id in (13, 14, 15, 18)
    ]
    assert_same_rows(quarantine_df.select("path"), expected)
    assert quarantine_df.filter("content IS NOT NULL").count() == 3


def test_compaction_quarantines_rows_with_null_id(spark, odd_folder, tmp_path):
    _, null_id_df = run_with_side_output(
        spark, compact_fixtures, odd_folder, tmp_path, "without_id"
    )
    assert_same_rows(null_id_df.select("id", "attendance"), [(None, 3)] * 2)


def test_dynamic_table_preserves_sample_payload_values(spark):
    folder = sample_folder("sf0.01")
    df = month_payload_dynamic_table(spark, folder)
    rows_by_key = {row[:3]: row.asDict(recursive=True) for row in df.collect()}
    _, payloads = run_duckdb_query(
        folder,
        """SELECT DISTINCT capture_id, request_id,
                  try_cast(body AS JSON) -> '$.tournaments[0].matches'
           FROM response_bodies WHERE url LIKE '%/tournaments/%&isAggregate=false'""",
    )
    for capture_id, request_id, matches in payloads:
        for pos, match in enumerate(json.loads(matches or "[]")):
            row = rows_by_key.pop((capture_id, request_id, pos))
            for key in match.keys() - {"incidents", "bets"}:
                assert row[key] == match[key] or json.loads(str(row[key])) == match[key]
    assert not rows_by_key and not {"incidents", "bets"} & set(df.columns)


def test_dynamic_table_handles_edge_case_field_names_and_types(spark, tmp_path):
    tables = handmade.InputTablesBuilder()
    matches = [
        {
            "id": 1,
            "ID": "x",
            "odds": 2,
            "mixed": [1],
            "a.b": {"c d": [1.5]},
            "match_pos": True,
        },
        {"odds": float("nan"), "mixed": "text", "never": None, "": {}},
    ]
    tables.capture(
        "matches", "9", (handmade.month_url("202501"), handmade.month_payload(*matches))
    )
    df = month_payload_dynamic_table(spark, tables.write(tmp_path))
    types = dict(df.dtypes)
    assert (types["id"], types["odds"], types["never"]) == (
        "bigint",
        "bigint",
        "string",
    )
    assert len(types) == 3 + len({"starttime"}.union(*matches))
    assert_same_rows(
        df.select("match_pos", "odds", "mixed", "`a.b`"),
        [(0, 2, "[1]", '{"c d":[1.5]}'), (1, None, '"text"', None)],
    )


def test_expand_variant_map_infers_lossless_types_for_wide_schema(spark):
    int_fields = {f"field{number}": number for number in range(600)}
    matches = [
        {
            **int_fields,
            "exact": 9007199254740993,
            "huge": 1e300,
            "by_id": dict.fromkeys(range(700), 1),
        },
        {"exact": 0.25, "huge": 1},
    ]
    json_df = create_small_table(
        spark, [{"text": json.dumps(match)} for match in matches], "text string"
    )
    wide_df = expand_variant_map(
        json_df.selectExpr("parse_json(text)::map<string, variant> AS fields"), "fields"
    )
    other_types = {"exact": "decimal(18,2)", "huge": "double", "by_id": "variant"}
    assert dict(wide_df.dtypes) == dict.fromkeys(int_fields, "bigint") | other_types
    assert_same_rows(
        wide_df.select("field599", "exact", "huge"),
        [(599, Decimal(9007199254740993), 1e300), (None, Decimal("0.25"), 1.0)],
    )


def test_url_lookup_finds_substrings_of_any_length_in_long_target(spark, tmp_path):
    segment = "é".join(map(str, range(6000)))
    target = f"{handmade.SITE}/matches/{segment}/live"
    substrings = [
        segment[size : 2 * size] for size in (*range(70), *range(500, 14_000, 500))
    ]
    near_misses = [f"x{url}" for url in substrings[1:]]
    tables = handmade.InputTablesBuilder()
    tables.capture(
        "events", 1, *((url, None) for url in [target, *substrings, *near_misses])
    )
    result_df = url_substring_lookup(spark, tables.write(tmp_path)).select(
        "url", "is_equal"
    )
    assert_same_rows(result_df, [(url, url == target) for url in [target, *substrings]])
