"""Per-season summary of the store's contents after a run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from pitchlake.analytics.events import write_event_table
from pitchlake.extract.documents import parse_artifacts
from pitchlake.operators.keyed import flag_presence, lookup_join
from pitchlake.reports.inventory import coverage
from pitchlake.sources.store import MANAGED_TABLES, Store


def build_season_report(store: Store, run_id: str, event_table: str) -> DataFrame:
    """Write the event table and return each season's coverage and event counts.

    ``events`` is the season total; ``new_events`` covers only the matches saved by ``run_id``.
    """
    objects = store.artifacts.objects()
    event_counts = write_event_table(objects, event_table).groupBy("match_id").count()
    run_documents = parse_artifacts(
        store.artifacts.written_by(run_id), "matchId bigint"
    )
    season_matches = (
        store.table("season_matches").select("season_id", "match_id").distinct()
    )
    season_totals = (
        lookup_join(
            season_matches,
            flag_presence(event_counts, run_documents, ["match_id"], "is_new"),
            ["match_id"],
        )
        .groupBy("season_id")
        .agg(
            expr("sum(count) AS events"),
            expr("sum(if(is_new, count, 0)) AS new_events"),
        )
    )
    season_coverage = coverage(*map(store.table, MANAGED_TABLES), objects)
    return lookup_join(season_coverage, season_totals, ["season_id"]).fillna(
        0, ["events", "new_events"]
    )
