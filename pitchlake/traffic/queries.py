"""Traffic jobs over a folder of input tables. Outputs go to ``location``, or to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.sources.inputs import read_table
from pitchlake.traffic import entries, estimates, reports, responses
from pitchlake.workspace import scratch_folder


def _read_network_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "network_log")


def netlog_flatten(
    spark: SparkSession, data_dir: str, *, location: str | None = None
) -> DataFrame:
    """Flatten raw log entries into a table, quarantining unreadable ones."""
    flattened = entries.write_flattened(
        _read_network_log(spark, data_dir), location or scratch_folder(spark, "log")
    )
    return flattened.drop("params", "run_id")


def netlog_param_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns that the log's params expand into, per method."""
    return entries.profile_param_keys(_read_network_log(spark, data_dir))


def response_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each logged response to the size and digest of its fetched body."""
    bodies = read_table(spark, data_dir, "response_bodies")
    return responses.join_response_bodies(_read_network_log(spark, data_dir), bodies)


def data_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter captured traffic to the season, month and match responses."""
    responses_df = responses.data_responses(
        _read_network_log(spark, data_dir), "status"
    )
    return responses.mark_first_and_last(
        responses_df.select("capture_id", "pos", "kind", "url", "status")
    )


def first_response_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the first month response per capture and month, counting the duplicates dropped."""
    return responses.get_captured_months(
        read_table(spark, data_dir, "captures"), _read_network_log(spark, data_dir)
    )


def url_substring_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where substring matching of responses to a target URL differs from exact matching."""
    return responses.find_url_substring_matches(_read_network_log(spark, data_dir))


def failed_capture_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """For page loads missing the expected response, show what was captured instead."""
    return reports.find_failed_captures(
        read_table(spark, data_dir, "captures"), _read_network_log(spark, data_dir)
    )


def missing_body_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per run how many data responses have no body, and how many a reload recovered."""
    bodies = read_table(spark, data_dir, "response_bodies")
    return reports.count_missing_bodies(_read_network_log(spark, data_dir), bodies)


def request_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each request's log entries into one record with latency, size and outcome."""
    return reports.request_timings(_read_network_log(spark, data_dir))


def host_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each run's responses per host, to monitor source load and throttling."""
    return reports.host_traffic(_read_network_log(spark, data_dir))


def approx_distinct_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct URLs fetched per run and across all runs."""
    return estimates.distinct_urls(_read_network_log(spark, data_dir))


def approx_wait_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail latency per resource type, to help pace page loads."""
    return estimates.estimate_wait_quantiles(_read_network_log(spark, data_dir))


def approx_frequent_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent URLs in captured traffic, as candidates for caching or dropping."""
    return estimates.estimate_frequent_urls(_read_network_log(spark, data_dir))
