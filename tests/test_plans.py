"""Test physical plan properties that affect performance at scale but are not visible in results."""

import re

import pytest

from pitchlake.catalog import get_all_queries
from tests.support import physical_plan, sample_folder, settings, written_plans


@pytest.fixture
def plan_of(spark):
    """Yield a function that returns the physical plans for a query's writes and its result."""

    def get_query_plans(name: str) -> str:
        with written_plans() as plans:
            result_df = get_all_queries()[name](spark, sample_folder("sf0.001"))
        return "\n".join([*plans, physical_plan(result_df)])

    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        yield get_query_plans


@pytest.mark.parametrize(
    "name",
    [
        "netlog_flatten",
        "request_timings",
        "host_traffic",
        "month_payload_matches",
        "match_page_lineups",
        "team_match_stats",
        "event_tag_counts",
    ],
)
def test_json_is_parsed_once(plan_of, name):
    assert plan_of(name).count("from_json(StructField") == 1


def test_matches_step_parses_log_and_payloads_once_each(plan_of):
    # Count only typed parses: non-object payloads also get an untyped JSON validity check.
    pattern = r"from_json\(StructField\(\w+,ArrayType\(StructType\(StructField\((\w+)"
    assert sorted(re.findall(pattern, plan_of("matches_step"))) == [
        "message",
        "tournaments",
    ]


def test_month_range_filter_is_pushed_down(plan_of):
    pushed_filters = "GreaterThanOrEqual(date,202409), LessThanOrEqual(date,202501)"
    assert pushed_filters in plan_of("select_matches_by_month_range")


@pytest.mark.parametrize("name", ["season_coverage", "store_consistency"])
def test_path_queries_prune_content_column(plan_of, name):
    schemas = re.findall(r"ReadSchema: (\S+)", plan_of(name))
    assert "struct<path:string>" in schemas and "content" not in "".join(schemas)


@pytest.mark.parametrize(
    "name", ["team_match_stats", "possession_chains", "request_timings"]
)
def test_query_uses_single_shuffle(plan_of, name):
    assert plan_of(name).count("Exchange") == 1
