"""Fault injection for verifying that an interrupted run can recover on a given file system."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from pitchlake.sources.store import Store

# A failure just before writing these tables leaves the store partially written: fixtures without
# routing rows, or documents without audit rows.
CRITICAL_WRITES = ("season_matches", "scrape_runs")


class PlannedStop(RuntimeError):
    """Raised when an injected fault aborts an attempt."""


class FaultInjectingStore(Store):
    """A store that raises `PlannedStop` once before the first write to each specified table."""

    def __init__(self, store: Store, stop_before: Iterable[str] = CRITICAL_WRITES):
        super().__init__(store.spark, store.location, store.history, store.documents)
        self._stops_left = set(stop_before)

    def write(self, name: str, rows: DataFrame) -> int:
        if name in self._stops_left:
            self._stops_left.remove(name)
            raise PlannedStop(f"before writing {name}")
        return super().write(name, rows)
