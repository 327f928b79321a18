"""Dry runs that list pending work for the matches and events steps without reading bodies."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from pitchlake.operators.keyed import flag_presence, not_in
from pitchlake.operators.ordered import with_running_totals
from pitchlake.plans.events import with_start_time
from pitchlake.plans.matches import get_captured_months
from pitchlake.plans.run import Run
from pitchlake.plans.selection import select_matches
from pitchlake.sources.store import Store
from pitchlake.traffic.captures import CapturedTraffic


def find_new_months(recording: CapturedTraffic, season_matches: DataFrame) -> DataFrame:
    """Return captured months that aren't stored yet.

    ``season_has_months`` flags those that the closed-season rule would skip.
    """
    months = get_captured_months(recording, recording.newest("matches"))
    missing = not_in(months, season_matches, ["season_id", "date"])
    return flag_presence(
        missing, season_matches, ["season_id"], "season_has_months"
    ).select("season_id", "date", "url", "capture_id", "season_has_months")


def pending_matches(store: Store, as_of: datetime) -> DataFrame:
    """Return played matches without an event document, numbered within their season."""
    keys = ["season_id", "match_id", "match_path"]
    matches = select_matches(
        store.table("season_matches"), store.table("seasons"), Run()
    )
    missing = not_in(
        matches.filter("match_id IS NOT NULL").select(*keys).distinct(),
        store.artifacts.versions(),
        ["match_path"],
    )
    played = with_start_time(missing, store.table("monthly_matches"), as_of).filter(
        "has_happened"
    )
    return with_running_totals(
        played.select(*keys), ["season_id"], ["match_path", "match_id"], position=lit(1)
    ).selectExpr(*keys, "position", "position_total AS total")
