"""Analytics queries over input tables or a store. Outputs go to ``location`` or scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.analytics import events, performance, possessions, star
from pitchlake.sources.inputs import Source, read_table, read_tables
from pitchlake.workspace import scratch_folder


def _read_stored_objects(spark: SparkSession, source: Source) -> DataFrame:
    return read_table(spark, source, "stored_objects")


def match_events_table(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Flatten the stored event documents into a typed table with one row per event."""
    location = location or scratch_folder(spark, "events")
    return events.write_event_table(_read_stored_objects(spark, source), location)


def event_tag_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Decode event tags with each document's own dictionary and count them per team."""
    return events.tag_counts(_read_stored_objects(spark, source))


def team_formations(spark: SparkSession, source: Source) -> DataFrame:
    """Show which formations each team used and for how long."""
    return events.formations(_read_stored_objects(spark, source))


def team_match_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Summarise passing and shooting per team and match."""
    return performance.team_match_stats(_read_stored_objects(spark, source))


def player_season_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate each player's passes, shots and goals per season and rank by goals."""
    season_matches = read_table(spark, source, "season_matches")
    return performance.player_season_stats(
        _read_stored_objects(spark, source), season_matches
    )


def league_tables(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each season's standings from the stored fixtures."""
    tables = read_tables(spark, source, "monthly_matches", "season_matches")
    return performance.league_tables(*tables)


def possession_chains(spark: SparkSession, source: Source) -> DataFrame:
    """Sessionize stored match events into possessions, with the start and outcome of each."""
    return possessions.build_possessions(_read_stored_objects(spark, source))


def match_star_schema(
    spark: SparkSession, source: Source, *, location: str | None = None
) -> DataFrame:
    """Write team, player, match and appearance tables and return denormalized appearances."""
    tables = read_tables(spark, source, "stored_objects", "monthly_matches")
    return star.write_star_schema(
        *tables, location or scratch_folder(spark, "star")
    ).joined()
