"""The matches step: load monthly payloads into ``monthly_matches`` and ``season_matches``."""

from __future__ import annotations

import time
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, lit, when, zeroifnull

from pitchlake.extract.months import with_fixtures
from pitchlake.functions.paths import match_path
from pitchlake.functions.times import as_utc, time_literal
from pitchlake.functions.urls import Site
from pitchlake.operators.keyed import flag_presence, lookup_join, not_in, only_in
from pitchlake.operators.ordered import with_running_totals
from pitchlake.plans.run import (
    Run,
    StepReport,
    record_outcomes,
    report_step,
    status_count_exprs,
)
from pitchlake.plans.selection import select_seasons
from pitchlake.session import run_concurrently
from pitchlake.sources.fixtures import open_current_fixtures, latest_fixtures
from pitchlake.sources.store import Store
from pitchlake.traffic.captures import CapturedTraffic
from pitchlake.workspace import stage, stage_with_metrics, transient

_SEASON_KEY = ("season_id", "season_prefix")
_COMPARED_FIELDS = ("starttime", "status", "home_score", "away_score")


class LoadedMonths(NamedTuple):
    """The step's report, and the rows it added to ``season_matches`` with their ``starttime``."""

    report: StepReport
    routes: DataFrame


def save_matches(store: Store, recording: CapturedTraffic, run: Run) -> StepReport:
    """Run `load_months` as a job step and return its report."""
    with transient(store.spark):
        return load_months(store, recording, run).report


def load_months(store: Store, recording: CapturedTraffic, run: Run) -> LoadedMonths:
    """Incrementally load captured months for all of the run's seasons in one batch.

    A missing or malformed payload fails its month, or with ``closed_seasons`` its whole season.
    ``season_matches`` is written last because it acts as the commit marker for a month: a run that
    fails between the two writes can simply be rerun.
    """
    start_time = time.monotonic()
    seasons = select_seasons(store.table("seasons"), run)
    plan = _plan_months(
        recording, seasons, store.table("season_matches", without_run=run.run_id), run
    )
    payloads, written_at = run_concurrently(
        store.spark,
        lambda: recording.with_body(plan),
        lambda: _next_write_timestamp(store, run),
    )
    months = _parse_month_payloads(payloads)
    if run.closed_seasons:
        months = _propagate_season_failures(stage(months))
    months, metrics = stage_with_metrics(months, rows=zeroifnull(F.sum("match_rows")))
    months_to_save = months.filter("match_rows > 0").withColumn(
        "run_id", lit(run.run_id)
    )
    season_matches = _build_season_match_rows(months_to_save, recording.site)

    def write_tables() -> None:
        if metrics["rows"]:
            store.write(
                "monthly_matches", _build_fixture_rows(months_to_save, written_at)
            )
            store.write("season_matches", season_matches.drop("starttime"))

    outcomes = months.select(
        *_SEASON_KEY, "date", "status", "reason", "match_rows", "capture_id"
    )
    status_counts, *_ = run_concurrently(
        store.spark,
        lambda: aggregate_season_outcomes(outcomes)
        .agg(*status_count_exprs().values())
        .first(),
        lambda: record_outcomes(store, "month_outcomes", outcomes, run),
        write_tables,
    )
    return LoadedMonths(
        report_step("matches", run, start_time, status_counts, metrics["rows"]),
        season_matches,
    )


def aggregate_season_outcomes(month_outcomes: DataFrame) -> DataFrame:
    """Aggregate month outcomes per season, with status precedence saved > failed > skipped."""
    agg_exprs = [
        """CASE WHEN bool_or(status = 'saved') THEN 'saved'
                WHEN bool_or(status = 'failed') THEN 'failed' ELSE 'skipped' END AS status""",
        "count_if(status = 'saved') AS months",
        "sum(match_rows) AS match_rows",
    ]
    return month_outcomes.groupBy(*_SEASON_KEY).agg(*map(expr, agg_exprs))


def get_captured_months(recording: CapturedTraffic, captures: DataFrame) -> DataFrame:
    """Return the ``date``, ``url`` and ``request_id`` of each month in the season captures."""
    months = recording.month_pages(captures)
    return lookup_join(months, captures.drop("page_url"), ["capture_id"], "inner")


def update_current_fixtures(store: Store) -> DataFrame:
    """Upsert each match's latest record into the current fixtures table and return the table."""
    table = open_current_fixtures(store.spark, f"{store.location}/current/fixtures")
    table.upsert(table.changes(store.table("monthly_matches").filter("id IS NOT NULL")))
    return table.read()


def merge_current_fixtures(store: Store, run_id: str) -> DataFrame:
    """Run `update_current_fixtures` and label each fixture with its change type for the given run.

    ``change`` is 'inserted', 'updated' or 'unchanged' for matches loaded by the run, based on
    start time, status and score, and 'kept' for all others.
    """
    comparison_struct = f"struct({', '.join(_COMPARED_FIELDS)})"
    previous = latest_fixtures(
        store.table("monthly_matches", without_run=run_id), *_COMPARED_FIELDS
    )
    change_type = (
        when(col("run_id") != run_id, "kept")
        .when(isnull("before"), "inserted")
        .when(expr(f"before = {comparison_struct}"), "unchanged")
        .otherwise("updated")
    )
    return (
        update_current_fixtures(store)
        .join(
            previous.selectExpr("match_id AS id", f"{comparison_struct} AS before"),
            "id",
            "left",
        )
        .select("id", *_COMPARED_FIELDS, change_type.alias("change"))
    )


def _plan_months(
    recording: CapturedTraffic, seasons: DataFrame, stored_matches: DataFrame, run: Run
) -> DataFrame:
    """Return one row per captured month, or one row with a null date for a season with none."""
    already_loaded = stored_matches.filter(lit(not run.force_matches))
    grain = ["season_id", "date"]
    open_seasons = seasons
    if run.closed_seasons:
        grain = ["season_id"]
        open_seasons = not_in(seasons, already_loaded, ["season_id"])
    captures = only_in(
        recording.newest("matches", run.captured_before), open_seasons, ["season_id"]
    )
    months = lookup_join(
        seasons, get_captured_months(recording, captures), ["season_id"]
    )
    return flag_presence(months, already_loaded, grain, "stored").selectExpr(
        "* EXCEPT (stored)",
        "CASE WHEN stored THEN 'already_stored' WHEN date IS NULL THEN 'no_months' END AS reason",
    )


def _parse_month_payloads(payloads: DataFrame) -> DataFrame:
    status = """CASE WHEN reason IS NULL THEN 'saved'
                     WHEN reason IN ('already_stored', 'no_months') THEN 'skipped'
                     ELSE 'failed' END"""
    return (
        with_fixtures(payloads)
        .withColumn("reason", expr("coalesce(reason, if(is_json, NULL, 'bad_json'))"))
        .selectExpr(
            "* EXCEPT (url, is_json)",
            f"{status} AS status",
            "coalesce(array_size(matches), 0L) AS match_rows",
        )
    )


def _propagate_season_failures(months: DataFrame) -> DataFrame:
    flagged = flag_presence(
        months, months.filter("status = 'failed'"), ["season_id"], "spoilt"
    )
    return flagged.withColumns(
        {
            "status": expr("if(spoilt, 'failed', status)"),
            "reason": expr("coalesce(reason, if(spoilt, 'other_month_failed', NULL))"),
            "match_rows": expr("if(spoilt, 0, match_rows)"),
        }
    ).drop("spoilt")


def _next_write_timestamp(store: Store, run: Run) -> datetime:
    """Return the run's start time, advanced past the last write if needed so new rows are latest."""
    stored_fixtures = store.table("monthly_matches", without_run=run.run_id)
    last_written_at = stored_fixtures.agg(F.max("written_at")).first()[0]
    run_start = as_utc(run.created_ts)
    return (
        max(run_start, last_written_at + timedelta(microseconds=1))
        if last_written_at
        else run_start
    )


def _build_fixture_rows(months: DataFrame, written_at: datetime) -> DataFrame:
    """Explode months into full match rows, with ``pos`` numbering the run's rows in capture order."""
    order_by = ["captured_at", "capture_id", "date", "season_prefix"]
    numbered = with_running_totals(
        months, ["run_id"], order_by, through=col("match_rows")
    )
    return numbered.selectExpr("*", "posexplode(matches) AS (place, match)").select(
        "match.*",
        "run_id",
        expr("through - match_rows + place AS pos"),
        time_literal(written_at).alias("written_at"),
        expr("extras[place] AS new_fields"),
    )


def _build_season_match_rows(months: DataFrame, site: Site) -> DataFrame:
    match_id = col("match_id")
    explode_expr = (
        "inline(arrays_zip(matches.id, matches.starttime)) AS (match_id, starttime)"
    )
    return months.selectExpr(*_SEASON_KEY, "date", "run_id", explode_expr).select(
        match_id,
        match_path(col("season_prefix"), col("date"), match_id).alias("match_path"),
        site.match_url(match_id).alias("match_url"),
        "date",
        "season_id",
        "starttime",
        "run_id",
    )
