"""Test sketch estimates against exact results on samples and a log that forces approximation."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from pitchlake.sources.inputs import read_table
from pitchlake.specifications import load_specification
from pitchlake.traffic import estimates, queries
from tests.support import assert_same_rows, run_duckdb_query


@pytest.fixture(scope="module", params=["sample", "long"])
def folder(request, spark, mixed_folder, tmp_path_factory):
    if request.param == "sample":
        return mixed_folder
    # Half of the synthetic responses have unique URLs; the rest are skewed over a small URL set.
    url_expr = "if(id % 4 = 1, 'own/' || id, 'shared/' || int(exp(pmod(hash(id), 6000) / 1000)))"
    message_expr = f"""to_json(named_struct('message', named_struct(
        'method', if(id % 2 = 0, 'Network.requestWillBeSent', 'Network.responseReceived'),
        'params', named_struct('requestId', string(id DIV 2), 'type', string(nullif(id % 3, 0)),
                               'response', named_struct('url', {url_expr})))))"""
    folder = tmp_path_factory.mktemp("long")
    spark.range(200_000).selectExpr(
        "id DIV 100 AS capture_id",
        "id AS pos",
        "string(least(id % 7, 2)) AS run_id",
        "bigint(pmod(hash(id), if(id % 2 = 0, 50, 90000))) AS timestamp",
        "'INFO' AS level",
        f"{message_expr} AS message",
    ).write.parquet(f"{folder}/network_log.parquet")
    return str(folder)


@pytest.fixture(scope="module")
def responses(folder):
    return run_duckdb_query(
        folder, f"SELECT run_id, url FROM ({load_specification('traffic/responses')})"
    )[1]


def test_distinct_url_counts_are_within_tolerance_and_ignore_duplicates(
    spark, folder, responses
):
    urls_by_run = defaultdict(list)
    for run_id, url in responses:
        urls_by_run[run_id].append(url)
        urls_by_run[None].append(url)
    result = queries.approx_distinct_urls(spark, folder).collect()
    assert {row.run_id: row.responses for row in result} == {
        run: len(urls_by_run[run]) for run in urls_by_run
    }
    for row in result:
        exact_count = len(set(urls_by_run[row.run_id]))
        assert abs(row.distinct_urls - exact_count) <= max(2, 0.05 * exact_count)
    log_df = read_table(spark, folder, "network_log")
    assert_same_rows(
        estimates.distinct_urls(log_df.union(log_df).repartition(7)), result
    )


def test_wait_quantiles_are_observed_values_within_rank_tolerance(spark, folder):
    waits = defaultdict(list)
    for resource_type, wait in run_duckdb_query(
        folder, load_specification("traffic/waits")
    )[1]:
        waits[resource_type].append(wait)
    result = queries.approx_wait_quantiles(spark, folder).collect()
    assert {row[0]: row.requests for row in result} == {
        key: len(waits[key]) for key in waits
    }
    for resource_type, count, *values in result:
        sorted_waits = sorted(waits[resource_type])
        for quantile, value in zip((0.5, 0.95, 0.99), values):
            assert value in sorted_waits
            assert bisect_left(sorted_waits, value) <= (quantile + 0.005) * count
            assert bisect_right(sorted_waits, value) >= (quantile - 0.005) * count


def test_frequent_urls_match_heavy_hitters_within_tolerance(spark, folder, responses):
    exact_counts = Counter(url for _, url in responses)
    total = len(responses)
    result = queries.approx_frequent_urls(spark, folder).collect()
    heavy_hitters = {
        url for url, count in exact_counts.items() if count >= 0.005 * total
    }
    assert heavy_hitters and heavy_hitters <= {row.url for row in result}
    for url, estimate, reported_total in result:
        assert exact_counts[url] >= 0.004 * total and reported_total == total
        assert abs(estimate - exact_counts[url]) <= 0.001 * total
