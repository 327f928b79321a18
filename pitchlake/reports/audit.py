"""Reports on ``scrape_runs``, the audit table for the events step."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, floor, lit

from pitchlake.functions.times import parse_start, seconds_between
from pitchlake.operators.keyed import sum_by_key, lookup_join
from pitchlake.operators.ordered import with_running_totals
from pitchlake.plans.run import STATUSES
from pitchlake.sources.fixtures import latest_fixtures

_ITEM_KEY = ("season_id", "date", "match_id")


def resolve_match_outcomes(scrape_runs: DataFrame) -> DataFrame:
    """Return one row per run and match, with a 1 in one of ``saved``, ``skipped`` or ``failed``.

    Across a run's attempts, the order of precedence is saved, failed, then skipped.
    """
    return (
        scrape_runs.groupBy("scrape_run_id", *_ITEM_KEY)
        .agg(F.max("is_scrapped").alias("best"))
        .selectExpr(
            "* EXCEPT (best)",
            "int(best IS TRUE) AS saved",
            "int(best IS NULL) AS skipped",
            "int(best IS FALSE) AS failed",
        )
    )


def count_statuses_by_run(scrape_runs: DataFrame, run_settings: DataFrame) -> DataFrame:
    """Return status counts, attempt count and failure rate for every run in either table."""
    attempts = scrape_runs.select("scrape_run_id", "created_ts").distinct()
    counts = sum_by_key(
        ["scrape_run_id"],
        resolve_match_outcomes(scrape_runs).select("scrape_run_id", *STATUSES),
        attempts.selectExpr("scrape_run_id", "1 AS attempts"),
    )
    return (
        run_settings.select("run_id", "tournament_name")
        .join(counts.withColumnRenamed("scrape_run_id", "run_id"), "run_id", "full")
        .fillna(0)
        .withColumn("failure_rate", expr("try_divide(failed, saved + failed)"))
    )


def compute_progress_milestones(
    scrape_runs: DataFrame, interval: int = 50
) -> DataFrame:
    """Return each run's cumulative counts every ``interval`` matches and at its last match."""
    progress = with_running_totals(
        resolve_match_outcomes(scrape_runs),
        ["scrape_run_id"],
        [asc_nulls_last(name) for name in _ITEM_KEY],
        position=lit(1),
        **{status: col(status) for status in STATUSES},
    )
    position = col("position")
    is_milestone = (position % interval == 0) | (position == col("position_total"))
    return progress.filter(is_milestone).selectExpr(
        "scrape_run_id", "position", "position_total AS total", *STATUSES
    )


def summarize_attempts(scrape_runs: DataFrame) -> DataFrame:
    """Summarize each match's attempts across runs, including failures since it was last saved."""
    attempt_rows = scrape_runs.filter(
        "match_id IS NOT NULL AND is_scrapped IS NOT NULL"
    )
    attempts = attempt_rows.select(
        "match_id", "scrape_run_id", "created_ts", "is_scrapped"
    ).distinct()
    successes = attempt_rows.filter("is_scrapped").groupBy("match_id")
    agg_exprs = [
        "count(*) AS attempts",
        "count_if(NOT is_scrapped) AS failures",
        "min(created_ts) FILTER (WHERE is_scrapped) AS first_saved_at",
        "max(created_ts) AS last_attempt_at",
        "count_if(NOT is_scrapped AND (created_ts > last_saved_at) IS NOT FALSE) AS open_failures",
    ]
    return (
        lookup_join(
            attempts,
            successes.agg(F.max("created_ts").alias("last_saved_at")),
            ["match_id"],
        )
        .groupBy("match_id")
        .agg(*map(expr, agg_exprs))
    )


def compute_acquisition_delay(
    scrape_runs: DataFrame, monthly_matches: DataFrame
) -> DataFrame:
    """Compute the exact median and p90 latency from kick-off to first save per tournament."""
    first_saves = (
        scrape_runs.filter("is_scrapped AND match_id IS NOT NULL")
        .groupBy("tournaments", "match_id")
        .agg(F.min("created_ts").alias("saved_at"))
    )
    delay = floor(seconds_between(parse_start(col("starttime")), col("saved_at")))
    histogram = (
        lookup_join(
            first_saves,
            latest_fixtures(monthly_matches, "starttime"),
            ["match_id"],
            "inner",
        )
        .groupBy("tournaments", delay.cast("bigint").alias("delay"))
        .count()
        .filter("delay IS NOT NULL")
    )
    agg_exprs = [
        "sum(count) AS matches",
        "min(delay) FILTER (WHERE 2 * reached >= reached_total) AS median_seconds",
        "min(delay) FILTER (WHERE 10 * reached >= 9 * reached_total) AS p90_seconds",
        "sum(if(delay BETWEEN 0 AND 86400, count, 0)) AS within_day",
    ]
    return (
        with_running_totals(histogram, ["tournaments"], ["delay"], reached=col("count"))
        .groupBy("tournaments")
        .agg(*map(expr, agg_exprs))
    )
