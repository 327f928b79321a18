"""Orchestrate the seasons, matches and events steps in order. Runs are resumable by run id."""

from __future__ import annotations

import logging
from dataclasses import asdict, fields
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from pitchlake.functions.times import as_utc
from pitchlake.plans.events import save_events
from pitchlake.plans.matches import save_matches
from pitchlake.plans.run import Run, StepReport
from pitchlake.plans.seasons import save_seasons
from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.session import run_concurrently
from pitchlake.sources.store import Store
from pitchlake.sources.tables import create_small_table
from pitchlake.traffic.captures import CapturedTraffic

logger = logging.getLogger(__name__)

STEPS = {"seasons": save_seasons, "matches": save_matches, "events": save_events}


def run_job(
    store: Store, recording: CapturedTraffic, run: Run | None = None, attempts: int = 1
) -> list[StepReport]:
    """Run the three steps in dependency order, trying up to ``attempts`` times.

    Each completed step is recorded in ``step_reports``. A retry with the same run id and options,
    in this process or another, resumes from the first step without a report.
    """
    run = run or Run()
    for attempt in range(1, attempts):
        try:
            return _run_attempt(store, recording, run)
        except Exception as error:
            logger.warning(
                "run=%s attempt=%d stopped: %r", run.short_id, attempt, error
            )
    return _run_attempt(store, recording, run)


def _run_attempt(
    store: Store, recording: CapturedTraffic, run: Run
) -> list[StepReport]:
    """Run the remaining steps, recording prior progress concurrently with each one."""
    reports = _load_completed_steps(store, run)
    remaining = [name for name in STEPS if name not in reports]
    logger.info("run=%s steps=%s options=%r", run.short_id, remaining, run)
    with store.running(run.run_id):
        for name in remaining:
            save_progress = partial(
                _record_progress, store, run, list(reports.values())
            )
            run_step = partial(STEPS[name], store, recording, run)
            _, reports[name] = run_concurrently(store.spark, save_progress, run_step)
    if remaining:
        _record_progress(store, run, list(reports.values()))
    return [reports[name] for name in STEPS]


def _record_progress(store: Store, run: Run, reports: list[StepReport]) -> None:
    if reports:
        rows = [
            {**asdict(report), "options": repr(run), "run_id": run.run_id}
            for report in reports
        ]
        store.write(
            "step_reports",
            create_small_table(store.spark, rows, TABLE_SCHEMAS["step_reports"]),
        )
    else:
        store.write("run_settings", _build_settings_row(store, run))


def _load_completed_steps(store: Store, run: Run) -> dict[str, StepReport]:
    reports_df = store.run_rows("step_reports", run.run_id).filter(
        col("options") == repr(run)
    )
    rows = reports_df.select(*(field.name for field in fields(StepReport))).take(
        len(STEPS)
    )
    return {row.step: StepReport(*row) for row in rows}


def _build_settings_row(store: Store, run: Run) -> DataFrame:
    settings = {
        **asdict(run),
        "created_ts": as_utc(run.created_ts),
        "run_type": "DATE_RANGE" if run.start_date and run.end_date else "FULL_RUN",
        "tournament_name": run.tournament,
        "season_filter": run.season,
        "match_filter": run.match,
    }
    return create_small_table(store.spark, [settings], TABLE_SCHEMAS["run_settings"])
