"""Run configuration and per-step reporting."""

from __future__ import annotations

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, replace, substring, when

from pitchlake.functions.times import utc_now
from pitchlake.sources.store import Store
from pitchlake.workspace import observe

logger = logging.getLogger(__name__)

STATUSES = ("saved", "skipped", "failed")
SHORT_ID_LENGTH = 8


@dataclass(frozen=True, kw_only=True)
class Run:
    """Configuration for one run. Empty strings are treated as unset; naive datetimes are UTC.

    Attributes:
        run_id: Identifies the partitions the run writes. Retries reuse the same ID.
        created_ts: Start time of the attempt.
        as_of: Matches starting at or after this time count as unplayed. Default: ``created_ts``.
        captured_before: Ignore captures taken at or after this time.
        tournament: Process only this tournament.
        season, match, start_date, end_date: Filters for the events step; see `match_filter`.
            ``season`` also filters the matches step.
        force_refresh_seasons, force_refresh_matches, force_refresh_events: Reprocess stored data.
            Forcing a step also forces all downstream steps.
        add_new_seasons: Check known tournaments for new seasons instead of skipping them.
        closed_seasons: Load each season all or nothing, and skip seasons with any stored month.
    """

    run_id: str = field(default_factory=lambda: str(uuid.uuid4()))
    created_ts: datetime = field(default_factory=utc_now, repr=False)
    as_of: datetime | None = None
    captured_before: datetime | None = None
    tournament: str | None = None
    season: str | None = None
    match: str | None = None
    start_date: str | None = None
    end_date: str | None = None
    force_refresh_seasons: bool = False
    force_refresh_matches: bool = False
    force_refresh_events: bool = False
    add_new_seasons: bool = False
    closed_seasons: bool = False

    @property
    def short_id(self) -> str:
        """The abbreviated run ID used in log messages."""
        return self.run_id[:SHORT_ID_LENGTH]

    @property
    def force_matches(self) -> bool:
        """Whether stored months are reloaded."""
        return self.force_refresh_seasons or self.force_refresh_matches

    @property
    def force_events(self) -> bool:
        """Whether stored event documents are replaced."""
        return self.force_matches or self.force_refresh_events

    @property
    def is_narrowed(self) -> bool:
        """Whether any filter restricts the matches processed by the events step."""
        return any(
            (
                self.tournament,
                self.season,
                self.match,
                self.start_date and self.end_date,
            )
        )

    def tournament_filter(self) -> Column:
        """Return the filter predicate on ``tournament_name``."""
        return (
            col("tournament_name") == self.tournament if self.tournament else lit(True)
        )

    def match_filter(self) -> Column:
        """Return the filter predicate for ``season_matches``; filters are never combined.

        The order of precedence is date range, season, then match. A date range requires both
        bounds and selects whole months.
        """
        if self.start_date and self.end_date:
            bounds = (
                month_of_date(lit(date)) for date in (self.start_date, self.end_date)
            )
            return col("date").between(*bounds)
        if self.season:
            return col("season_id") == self.season
        if self.match:
            return col("match_id") == parse_canonical_int(lit(self.match))
        return lit(True)


@dataclass(frozen=True)
class StepReport:
    """Counts of saved, skipped and failed tournaments, seasons or matches for one step."""

    step: str
    saved: int
    skipped: int
    failed: int
    rows_written: int
    seconds: float


def month_of_date(date: Column) -> Column:
    """Extract ``yyyyMM`` from a ``yyyy-MM-dd`` string without validating it."""
    return substring(replace(date, lit("-")), 1, 6)


def parse_canonical_int(text: Column) -> Column:
    """Parse a string as a bigint, returning null unless it is in canonical decimal form."""
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)


def status_count_exprs() -> dict[str, Column]:
    """Return aggregate expressions that count the rows with each ``status``."""
    return {status: expr(f"count_if(status = '{status}')") for status in STATUSES}


def record_outcomes(
    store: Store, table: str, outcomes: DataFrame, run: Run
) -> list[int]:
    """Write a step's outcomes to the run's partition and return counts in `STATUSES` order."""
    observed_outcomes, observation = observe(
        outcomes.withColumn("run_id", lit(run.run_id)), **status_count_exprs()
    )
    store.write(table, observed_outcomes)
    return [observation.get[status] for status in STATUSES]


def report_step(
    step: str,
    run: Run,
    start_time: float,
    status_counts: Sequence[int],
    rows_written: int,
) -> StepReport:
    """Log and return a step's report. ``start_time`` must come from ``time.monotonic()``."""
    report = StepReport(
        step, *status_counts, rows_written, time.monotonic() - start_time
    )
    logger.info("run=%s %s", run.short_id, report)
    return report
