"""Entry points for running the job and its selection queries on a directory of input tables.

The directory provides the captures and, as read-only history, the output of earlier runs. New
output is written to the store at ``location``, or to a scratch directory if none is given. The
default run has a fixed ID and timestamp for reproducibility; pass ``run`` to override it.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitchlake.functions.paths import format_match_id
from pitchlake.operators.keyed import lookup_join
from pitchlake.plans import backlog, selection, summaries
from pitchlake.plans.events import MATCH_KEY, save_events, with_outcome, with_start_time
from pitchlake.plans.job import run_job
from pitchlake.plans.matches import (
    load_months,
    merge_current_fixtures,
    save_matches,
    aggregate_season_outcomes,
    update_current_fixtures,
)
from pitchlake.plans.recovery import FaultInjectingStore
from pitchlake.plans.run import Run
from pitchlake.plans.seasons import current_seasons, save_seasons
from pitchlake.sources.fixtures import extract_new_fields
from pitchlake.sources.inputs import read_table, read_tables
from pitchlake.sources.store import Store
from pitchlake.traffic.captures import CapturedTraffic
from pitchlake.workspace import scratch_folder

DEFAULT_RUN_TIME = datetime(2025, 3, 15, 15)
DEFAULT_RUN = Run(run_id="run-new", created_ts=DEFAULT_RUN_TIME)


def _open_store(
    spark: SparkSession, data_dir: str | None, location: str | None = None
) -> Store:
    return Store(spark, location or scratch_folder(spark, "store"), history=data_dir)


def seasons_step(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Save the seasons of new tournaments and return the rows written."""
    store = _open_store(spark, data_dir, location)
    save_seasons(store, CapturedTraffic.read(spark, data_dir), run)
    return store.run_rows("seasons", run.run_id).select(
        "tournament_name", "id", "url", "season_prefix", "tournament_prefix", "run_id"
    )


def seasons_step_new_only(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Save new seasons, including those of known tournaments, and return the rows written."""
    store = _open_store(spark, data_dir, location)
    run = replace(run, add_new_seasons=True)
    save_seasons(store, CapturedTraffic.read(spark, data_dir), run)
    known_flags = store.run_rows("tournament_outcomes", run.run_id).select(
        "tournament_name", "known"
    )
    return lookup_join(
        store.run_rows("seasons", run.run_id), known_flags, ["tournament_name"]
    ).selectExpr(
        "tournament_name",
        "id",
        "url",
        "season_prefix",
        "run_id",
        "known AS known_tournament",
    )


def seasons_force_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Reload all captured seasons, register the ``current_seasons`` view and return its rows."""
    store = _open_store(spark, data_dir, location)
    run = replace(run, force_refresh_seasons=True)
    save_seasons(store, CapturedTraffic.read(spark, data_dir), run)
    current = current_seasons(
        store.table("seasons"), store.table("run_settings"), run.run_id
    )
    current.createOrReplaceTempView("current_seasons")
    return current.select(
        "tournament_name", "id", "url", "season_prefix", "run_id", "versions"
    )


def matches_step(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Save captured months not yet stored and return the routing rows with their start times."""
    store = _open_store(spark, data_dir, location)
    return load_months(store, CapturedTraffic.read(spark, data_dir), run).routes


def matches_step_closed_seasons(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load each season with no stored months, all or nothing, and return per-season outcomes."""
    store = _open_store(spark, data_dir, location)
    run = replace(run, closed_seasons=True)
    save_matches(store, CapturedTraffic.read(spark, data_dir), run)
    return aggregate_season_outcomes(store.run_rows("month_outcomes", run.run_id))


def matches_force_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Reload all captured months, merge them into the current fixtures and flag changes."""
    store = _open_store(spark, data_dir, location)
    run = replace(run, force_refresh_matches=True)
    save_matches(store, CapturedTraffic.read(spark, data_dir), run)
    return merge_current_fixtures(store, run.run_id)


def fixture_new_fields(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Reload all captured months and return the fields added by the source, with their types."""
    store = _open_store(spark, data_dir, location)
    save_matches(
        store,
        CapturedTraffic.read(spark, data_dir),
        replace(run, force_refresh_matches=True),
    )
    return extract_new_fields(update_current_fixtures(store))


def events_step(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Save missing event documents for played matches and return the status of each match."""
    store = _open_store(spark, data_dir, location)
    save_events(store, CapturedTraffic.read(spark, data_dir), run)
    return store.run_rows("match_outcomes", run.run_id).select(
        *MATCH_KEY, "status", "event_count"
    )


def events_force_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Overwrite stored documents from new captures, keeping the existing document on failure."""
    store = _open_store(spark, data_dir, location)
    run = replace(run, force_refresh_events=True)
    save_events(store, CapturedTraffic.read(spark, data_dir), run)
    return summaries.get_document_event_counts(store, run.run_id)


def events_date_range_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    tournament: str = "grand-amateur-league",
    start_date: str = "2024-10-20",
    end_date: str = "2025-01-05",
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Backfill one tournament's event documents for the months of a date range."""
    store = _open_store(spark, data_dir, location)
    run = replace(run, tournament=tournament, start_date=start_date, end_date=end_date)
    save_events(store, CapturedTraffic.read(spark, data_dir), run)
    key_cols = [*MATCH_KEY, "date", "season_id"]
    selected = selection.select_matches(
        store.table("season_matches"), store.table("seasons"), run
    )
    outcomes = store.run_rows("match_outcomes", run.run_id)
    return with_outcome(selected.select(*key_cols).distinct(), outcomes).select(
        *key_cols, "status", "event_count"
    )


def run_audit_log(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the events step and return the rows it appended to the audit table."""
    store = _open_store(spark, data_dir, location)
    save_events(store, CapturedTraffic.read(spark, data_dir), run)
    return store.run_rows("scrape_runs", run.run_id)


def full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Load seasons, matches and events incrementally and return totals per tournament."""
    store = _open_store(spark, data_dir, location)
    run_job(store, CapturedTraffic.read(spark, data_dir), run)
    return summaries.summarize_by_tournament(store, run)


def forced_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run a full refresh by forcing the seasons step, which cascades to matches and events."""
    forced_run = replace(run, force_refresh_seasons=True)
    return full_run(spark, data_dir, location=location, run=forced_run)


def filtered_full_run(
    spark: SparkSession,
    data_dir: str,
    *,
    tournament: str = "grand-amateur-league",
    season: str = "10500001",
    match: str | None = None,
    location: str | None = None,
) -> DataFrame:
    """Process a tournament in three runs: refresh one match, refresh one season, load the rest.

    ``match`` defaults to the lowest match ID captured for the tournament.
    """
    store = _open_store(spark, data_dir, location)
    recording = CapturedTraffic.read(spark, data_dir)
    tournament_run = replace(DEFAULT_RUN, run_id="run-all", tournament=tournament)
    if match is None:
        event_captures = recording.captures.filter("step = 'events'").filter(
            tournament_run.tournament_filter()
        )
        match = event_captures.agg(format_match_id(F.min("match_id"))).first()[0]
    runs = (
        replace(
            tournament_run, run_id="run-match", force_refresh_matches=True, match=match
        ),
        replace(
            tournament_run,
            run_id="run-season",
            force_refresh_matches=True,
            season=season,
        ),
        tournament_run,
    )
    for run in runs:
        run_job(store, recording, run)
    return summaries.summarize_by_match(store, *(run.run_id for run in runs))


def run_failure_log(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the job and log every failed tournament, month and match with a reason code."""
    store = _open_store(spark, data_dir, location)
    run_job(store, CapturedTraffic.read(spark, data_dir), run)
    return summaries.record_failures(store, run.run_id)


def run_outcome_reasons(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Run the job and count its tournaments, months and matches by status and reason."""
    store = _open_store(spark, data_dir, location)
    run_job(store, CapturedTraffic.read(spark, data_dir), run)
    return summaries.count_outcomes_by_reason(store, run.run_id)


def first_run_empty_store(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Bootstrap a store from captures only, without history, and return each match's status."""
    store = _open_store(spark, None, location)
    run_job(store, CapturedTraffic.read(spark, data_dir), run)
    outcomes = store.run_rows("match_outcomes", run.run_id)
    return with_start_time(
        outcomes, store.table("monthly_matches"), run.created_ts
    ).select(*MATCH_KEY, "starttime", "status", "event_count")


def successive_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    first_at: datetime = datetime(2025, 3, 8),
    second_at: datetime = DEFAULT_RUN_TIME,
    location: str | None = None,
) -> DataFrame:
    """Run the job on captures before ``first_at``, then on all, and return what each run wrote."""
    store = _open_store(spark, data_dir, location)
    recording = CapturedTraffic.read(spark, data_dir)
    run_job(
        store,
        recording,
        Run(run_id="run-a", created_ts=first_at, captured_before=first_at),
    )
    run_job(store, recording, Run(run_id="run-b", created_ts=second_at))
    return summaries.list_written_items(store, "run-a", "run-b")


def restart_after_stop(
    spark: SparkSession,
    data_dir: str,
    *,
    location: str | None = None,
    run: Run = DEFAULT_RUN,
) -> DataFrame:
    """Inject two partial-write failures, finish on the third attempt and return season totals."""
    store = _open_store(spark, data_dir, location)
    run_job(
        FaultInjectingStore(store),
        CapturedTraffic.read(spark, data_dir),
        run,
        attempts=3,
    )
    return summaries.per_season(store, run.run_id)


def run_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each run's settings into effective force flags and the one filter that applies."""
    settings = read_table(spark, data_dir, "run_settings")
    return selection.resolve_settings(settings).drop(*settings.drop("run_id").columns)


def select_matches_by_month_range(
    spark: SparkSession,
    data_dir: str,
    *,
    start_date: str = "2024-09-20",
    end_date: str = "2025-01-05",
) -> DataFrame:
    """List every tournament's matches in the months of a date range."""
    tables = read_tables(spark, data_dir, "season_matches", "seasons")
    selected = selection.select_matches(
        *tables, Run(start_date=start_date, end_date=end_date)
    )
    return selected.filter("tournament_name IS NOT NULL").distinct()


def select_matches_for_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the matches each run selects by date range, season, match ID or tournament."""
    tables = read_tables(spark, data_dir, "run_settings", "season_matches", "seasons")
    return selection.matches_for_runs(*tables)


def select_seasons_for_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasons each run would process, with the current season flagged."""
    return selection.seasons_for_runs(
        *read_tables(spark, data_dir, "run_settings", "seasons")
    )


def start_time_lookup(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Look up each known match's start time and determine whether it started before ``as_of``."""
    routes, fixtures = read_tables(spark, data_dir, "season_matches", "monthly_matches")
    return with_start_time(
        routes.select("match_id").dropna().distinct(), fixtures, as_of
    )


def new_months_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List captured months not yet stored, flagging those the closed-season rule would skip."""
    routes = read_table(spark, data_dir, "season_matches")
    return backlog.find_new_months(CapturedTraffic.read(spark, data_dir), routes)


def pending_matches(
    spark: SparkSession, data_dir: str, *, as_of: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Return the backlog of played matches without an event document, numbered per season."""
    return backlog.pending_matches(_open_store(spark, data_dir), as_of)
