"""Reports over input tables or a store. Outputs go to ``location``, or to a scratch directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.reports import audit, inventory, quality
from pitchlake.sources.inputs import Source, read_table, read_tables
from pitchlake.sources.store import MANAGED_TABLES
from pitchlake.workspace import scratch_folder


def stored_season_ids(spark: SparkSession, source: Source) -> DataFrame:
    """List the stored season ids and the current season for each tournament."""
    return inventory.list_season_ids(read_table(spark, source, "seasons"))


def stored_months(spark: SparkSession, source: Source) -> DataFrame:
    """List the months already stored per season and the gaps between them."""
    return inventory.months(read_table(spark, source, "season_matches"))


def season_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Report how many finished matches in each season have an event document."""
    return inventory.coverage(
        *read_tables(spark, source, *MANAGED_TABLES, "stored_objects")
    )


def store_consistency(spark: SparkSession, source: Source) -> DataFrame:
    """Find partial writes, orphans and missing files across the tables and documents."""
    tables = read_tables(
        spark, source, *MANAGED_TABLES, "scrape_runs", "stored_objects"
    )
    return inventory.find_inconsistencies(*tables)


def rescheduled_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find changes in match start times between consecutive stored versions."""
    return inventory.find_start_time_changes(
        read_table(spark, source, "monthly_matches")
    )


def run_status_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count saved, skipped and failed matches per run."""
    return audit.count_statuses_by_run(
        *read_tables(spark, source, "scrape_runs", "run_settings")
    )


def progress_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each run's cumulative counts at every 50th match and at the last match."""
    return audit.compute_progress_milestones(read_table(spark, source, "scrape_runs"))


def match_attempt_history(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize each match's attempts across runs to identify repeated failures."""
    return audit.summarize_attempts(read_table(spark, source, "scrape_runs"))


def acquisition_delay(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the delay between kick-off and a match's first save, per tournament."""
    return audit.compute_acquisition_delay(
        *read_tables(spark, source, "scrape_runs", "monthly_matches")
    )


def artifact_validation(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Validate every stored event document before downstream use and list those to refetch."""
    objects = read_table(spark, source, "stored_objects")
    return quality.validate_artifacts(
        objects, location or scratch_folder(spark, "validation")
    )


def event_revisions(spark: SparkSession, source: Source) -> DataFrame:
    """Show which events the source added, removed or corrected since a match was stored."""
    objects = read_table(spark, source, "stored_objects")
    return quality.find_event_revisions(
        objects, read_table(spark, source, "response_bodies")
    )


def score_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Check that the goals in each stored document add up to the fixture's final score."""
    objects = read_table(spark, source, "stored_objects")
    return quality.reconcile_scores(
        objects, read_table(spark, source, "monthly_matches")
    )
