"""The seasons step: load the ``seasons`` table from each tournament's latest captured page."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit, when

from pitchlake.extract.seasons import season_choices
from pitchlake.functions.binding import with_column_once
from pitchlake.functions.paths import folder
from pitchlake.operators.keyed import flag_presence, get_latest_records, lookup_join
from pitchlake.plans.run import Run, StepReport, record_outcomes, report_step
from pitchlake.session import run_concurrently
from pitchlake.sources.store import Store
from pitchlake.traffic.captures import CapturedTraffic
from pitchlake.workspace import stage_with_metrics, transient


def save_seasons(store: Store, recording: CapturedTraffic, run: Run) -> StepReport:
    """Save seasons for tournaments with none stored, and record each tournament's outcome.

    With ``add_new_seasons``, known tournaments are also read and only their new seasons are saved.
    With ``force_refresh_seasons``, all listed seasons are saved again. An invalid page fails only
    its own tournament.
    """
    start_time = time.monotonic()
    stored_seasons = store.table("seasons", without_run=run.run_id)
    with transient(store.spark):
        seasons = _extract_seasons(
            recording.with_body(_plan_tournaments(recording, stored_seasons, run))
        )
        if run.add_new_seasons and not run.force_refresh_seasons:
            seasons = flag_presence(
                seasons, stored_seasons, ["tournament_name", "id"], "stored"
            ).withColumn("id", expr("if(stored, NULL, id)"))
        seasons, metrics = stage_with_metrics(seasons, rows=count("id"))
        status_counts, _ = run_concurrently(
            store.spark,
            lambda: record_outcomes(
                store, "tournament_outcomes", _outcomes(seasons), run
            ),
            lambda: metrics["rows"]
            and store.write("seasons", _build_season_rows(seasons, run)),
        )
    return report_step("seasons", run, start_time, status_counts, metrics["rows"])


def current_seasons(
    seasons: DataFrame, run_settings: DataFrame, latest_run_id: str | None = None
) -> DataFrame:
    """Return one row per tournament and season, from the latest run that saved it.

    Runs are ordered by start time, with runs missing from ``run_settings`` treated as oldest.
    ``latest_run_id`` takes precedence over all other runs.
    """
    key_cols = ["tournament_name", "id"]
    versions = lookup_join(
        seasons.distinct(), run_settings.select("run_id", "created_ts"), ["run_id"]
    )
    versions = versions.withColumn("is_newest", col("run_id").eqNullSafe(latest_run_id))
    order_cols = ["is_newest", "created_ts", "run_id"]
    return get_latest_records(versions, key_cols, order_cols, versions=count("*")).drop(
        "is_newest", "created_ts"
    )


def _plan_tournaments(
    recording: CapturedTraffic, stored_seasons: DataFrame, run: Run
) -> DataFrame:
    latest_captures = recording.newest("seasons", run.captured_before).filter(
        run.tournament_filter()
    )
    skip_known = not (run.force_refresh_seasons or run.add_new_seasons)
    plan = flag_presence(
        latest_captures, stored_seasons, ["tournament_name"], "known"
    ).withColumn("reason", when(col("known") & lit(skip_known), "already_stored"))
    return plan.join(
        recording.season_pages(plan.filter("reason IS NULL")), "capture_id", "left"
    )


def _extract_seasons(pages: DataFrame) -> DataFrame:
    """Return one row per valid season ``id``, or one with a null ID if a tournament has none."""
    failure_reason_expr = """CASE WHEN choices IS NULL THEN 'no_select'
                      WHEN array_contains(choices.verdict, 'failed') THEN 'bad_option' END"""
    valid_ids_expr = (
        "array_distinct(filter(choices, choice -> choice.verdict = 'kept').season_id)"
    )
    return (
        with_column_once(pages, "choices", season_choices(col("body")))
        .withColumn("reason", expr(f"coalesce(reason, {failure_reason_expr})"))
        .selectExpr(
            "tournament_name",
            "page_url",
            "capture_id",
            "known",
            "reason",
            f"explode_outer(if(reason IS NULL, {valid_ids_expr}, NULL)) AS id",
        )
    )


def _build_season_rows(seasons: DataFrame, run: Run) -> DataFrame:
    return seasons.filter("id IS NOT NULL").select(
        "id",
        expr("concat(page_url, '/Seasons/', id) AS url"),
        folder("tournament_name", "id").alias("season_prefix"),
        folder("tournament_name").alias("tournament_prefix"),
        "tournament_name",
        lit(run.run_id).alias("run_id"),
    )


def _outcomes(seasons: DataFrame) -> DataFrame:
    return (
        seasons.groupBy("tournament_name", "known", "reason", "capture_id")
        .agg(count("id").alias("seasons_written"))
        .selectExpr(
            "tournament_name",
            "known",
            """CASE WHEN seasons_written > 0 THEN 'saved'
                    WHEN reason != 'already_stored' THEN 'failed' ELSE 'skipped' END AS status""",
            "if(seasons_written > 0, NULL, coalesce(reason, 'nothing_new')) AS reason",
            "seasons_written",
            "capture_id",
        )
    )
