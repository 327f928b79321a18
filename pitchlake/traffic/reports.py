"""Capture reports: failures, missing bodies, request timings and load on the source."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bool_or, col, count, expr, isnotnull, row_number, when

from pitchlake.functions.times import floor_millis
from pitchlake.functions.urls import DEFAULT_SITE, LIVE, SEASON, Site, extract_url_host
from pitchlake.operators.keyed import flag_presence, only_in
from pitchlake.schemas import BODY_KEY, ENTRY_KEY
from pitchlake.traffic.entries import (
    LOADING_FAILED,
    LOADING_FINISHED,
    RESPONSE_RECEIVED,
    REQUEST_WILL_BE_SENT,
    may_contain_any,
    parse_entries,
    extract_responses,
)
from pitchlake.traffic.responses import data_responses
from pitchlake.workspace import stage

# Maximum number of URLs reported for a failed capture of each step.
SHOWN_FOR_SEASONS, SHOWN_FOR_EVENTS = 20, 10


def response_count_exprs() -> list[Column]:
    """Return aggregate expressions that count total, error and throttled responses."""
    return [
        expr("count(*) AS responses"),
        expr("count_if(status >= 400) AS errors"),
        expr("count_if(status IN (403, 429)) AS throttled"),
    ]


def find_failed_captures(
    captures: DataFrame, log: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return season and match captures missing the expected URL, with the first URLs received."""
    # Entries that cannot contain a response only need to be counted, so they are not parsed.
    candidate_message = when(may_contain_any("response"), col("message"))
    entries = stage(
        parse_entries(log.withColumn("message", candidate_message), "url")
        .select(*ENTRY_KEY, "url")
        .distinct()
    )
    capture_stats = entries.groupBy("capture_id").agg(
        count("*").alias("total_entries"),
        count("url").alias("response_count"),
        bool_or(site.is_kind(col("url"), SEASON)).alias("has_season"),
        bool_or(site.is_kind(col("url"), LIVE)).alias("has_match"),
    )
    failed = stage(
        captures.filter("step IN ('seasons', 'events')")
        .join(capture_stats, "capture_id", "left")
        .filter("if(step = 'seasons', has_season, has_match) IS NOT TRUE")
        .select("capture_id", "step", "total_entries", "response_count")
        .fillna(0)
    )
    # Spark applies the row limit in each task before the shuffle, so large captures cause no skew.
    row_num = row_number().over(Window.partitionBy("capture_id").orderBy("pos"))
    first_urls = (
        only_in(entries.filter("url IS NOT NULL"), failed, ["capture_id"])
        .withColumn("place", row_num)
        .filter(col("place") <= max(SHOWN_FOR_SEASONS, SHOWN_FOR_EVENTS))
        .groupBy("capture_id")
        .agg(expr("sort_array(collect_list(struct(pos, url))).url AS urls"))
    )
    url_limit_sql = f"if(step = 'seasons', {SHOWN_FOR_SEASONS}, {SHOWN_FOR_EVENTS})"
    return failed.join(first_urls, "capture_id", "left").selectExpr(
        *failed.columns,
        f"coalesce(slice(urls, 1, {url_limit_sql}), array()) AS first_urls",
    )


def count_missing_bodies(
    log: DataFrame, bodies: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count responses without a body, and those recovered by a reload, per run and kind."""
    responses_df = data_responses(log, "run_id", "request_id", site=site)
    url_counts = stage(
        flag_presence(
            responses_df, bodies.filter("body IS NOT NULL"), BODY_KEY, "has_body"
        )
        .groupBy("capture_id", "url", "run_id", "kind")
        .agg(
            expr("count(*) AS responses"),
            expr("count_if(NOT has_body) AS without_body"),
        )
    )
    urls_with_body = url_counts.filter("without_body < responses")
    return (
        flag_presence(url_counts, urls_with_body, ["capture_id", "url"], "served")
        .groupBy("run_id", "kind")
        .agg(
            expr("sum(responses) AS responses"),
            expr("sum(without_body) AS without_body"),
            expr("sum(if(served, without_body, 0)) AS recovered"),
        )
    )


def request_timings(log: DataFrame) -> DataFrame:
    """Aggregate each request's send, response, finish and failure events into one record.

    Duplicates could only affect the send count, which uses distinct positions, so a single
    aggregation is enough.
    """
    columns = ["request_id", "request_url", "status", "size_bytes"]
    entries = parse_entries(log, *columns).filter(
        col("method").isin(
            REQUEST_WILL_BE_SENT, RESPONSE_RECEIVED, LOADING_FINISHED, LOADING_FAILED
        )
        & isnotnull("request_id")
    )

    def first_value_sql(method: str, column: str) -> str:
        return f"min_by({column}, pos) FILTER (WHERE method = '{method}')"

    agg_exprs = [
        f"max_by(request_url, pos) FILTER (WHERE method = '{REQUEST_WILL_BE_SENT}') AS url",
        f"bigint(size(collect_set(pos) FILTER (WHERE method = '{REQUEST_WILL_BE_SENT}'))) AS sends",
        f"{first_value_sql(RESPONSE_RECEIVED, 'status')} AS status",
        f"{first_value_sql(RESPONSE_RECEIVED, 'timestamp')} - {first_value_sql(REQUEST_WILL_BE_SENT, 'timestamp')} AS wait_ms",
        f"{first_value_sql(LOADING_FINISHED, 'size_bytes')} AS size_bytes",
        f"""CASE WHEN bool_or(method = '{LOADING_FAILED}') THEN 'failed'
                 WHEN bool_or(method = '{LOADING_FINISHED}') THEN 'finished' ELSE 'open' END AS outcome""",
    ]
    return entries.groupBy(*BODY_KEY).agg(*map(expr, agg_exprs))


def host_traffic(log: DataFrame) -> DataFrame:
    """Count responses, captures, errors, throttling and the per-minute peak by run and host."""
    responses_df = extract_responses(
        log, "run_id", "timestamp", "url", "status"
    ).select(
        *ENTRY_KEY,
        "run_id",
        "status",
        extract_url_host(col("url")).alias("host"),
        floor_millis(col("timestamp"), 60_000).alias("minute"),
    )
    minute_keys = ["run_id", "host", "minute"]
    capture_keys = ["run_id", "host", "capture_id"]
    agg_exprs = [
        "sum(responses) FILTER (WHERE minute IS NULL) AS responses",
        "count(capture_id) AS capture_count",
        "sum(errors) FILTER (WHERE minute IS NULL) AS errors",
        "sum(throttled) FILTER (WHERE minute IS NULL) AS throttled",
        "max(responses) FILTER (WHERE minute IS NOT NULL) AS peak_per_minute",
    ]
    return (
        responses_df.distinct()
        .groupingSets([minute_keys, capture_keys], *minute_keys, "capture_id")
        .agg(*response_count_exprs())
        .groupBy("run_id", "host")
        .agg(*map(expr, agg_exprs))
    )
