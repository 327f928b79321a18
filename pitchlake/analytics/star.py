"""Star schema with team, player and match dimensions and an appearances fact table."""

from __future__ import annotations

from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit

from pitchlake.extract.documents import (
    get_latest_documents,
    document_schema,
    events_schema,
)
from pitchlake.functions.times import parse_start
from pitchlake.operators.keyed import sum_by_key, get_latest_records, lookup_join
from pitchlake.session import run_concurrently
from pitchlake.sources.fixtures import latest_fixtures
from pitchlake.sources.tables import write_table
from pitchlake.workspace import stage, transient

_TEAM_SCHEMA = """struct<teamId: bigint, name: string,
                  players: array<struct<playerId: bigint, name: string, isFirstEleven: boolean>>>"""


class StarSchema(NamedTuple):
    """Three dimension tables, unique by id, and the appearances fact table that references them."""

    teams: DataFrame
    players: DataFrame
    matches: DataFrame
    appearances: DataFrame

    def validate(self) -> None:
        """Raise ``ValueError`` on a duplicate primary key or an orphaned foreign key."""
        dimensions = {
            "team": (self.teams, "team_id", "opponent_id"),
            "player": (self.players, "player_id"),
            "match": (self.matches, "match_id"),
        }
        violations = (
            sum_by_key(
                ["id"],
                table.selectExpr(f"{entity}_id AS id", "1 AS rows"),
                self.appearances.select(
                    explode(array(*foreign_keys)).alias("id")
                ).dropna(),
            )
            .filter("rows != 1")
            .withColumn("kind", lit(entity))
            for entity, (table, *foreign_keys) in dimensions.items()
        )
        if violation := reduce(DataFrame.union, violations).first():
            raise ValueError(
                f"The {violation.kind} {violation.id} has {violation.rows} rows."
            )

    def joined(self) -> DataFrame:
        """Return appearances joined with player and team names, kick-off time and score."""
        df = lookup_join(self.appearances, self.players, ["player_id"])
        return lookup_join(
            lookup_join(df, self.teams, ["team_id"]), self.matches, ["match_id"]
        ).selectExpr(
            "match_id",
            "player_id",
            "player_name",
            "team_id",
            "team_name",
            "opponent_id",
            "is_starter",
            "kickoff",
            "if(is_home, home_score, away_score) AS goals_for",
            "if(is_home, away_score, home_score) AS goals_against",
            "events",
        )


def write_star_schema(
    objects: DataFrame, monthly_matches: DataFrame, location: str
) -> StarSchema:
    """Write and validate the four tables. Names come from the latest document containing each id.

    Players are deduplicated per match, keeping the first lineup entry, home team before away.
    """
    with transient(objects.sparkSession):
        documents = stage(
            get_latest_documents(
                objects,
                document_schema(
                    f"home: {_TEAM_SCHEMA}, away: {_TEAM_SCHEMA}, {events_schema('player_id')}"
                ),
                "struct(modified_at, path) AS version",
                "document.matchCentreData.*",
            )
        )
        tables = _build_tables(documents, monthly_matches)._asdict()
        write_tasks = (
            partial(write_table, df, f"{location}/{name}")
            for name, df in tables.items()
        )
        star_schema = StarSchema(*run_concurrently(objects.sparkSession, *write_tasks))
    star_schema.validate()
    return star_schema


def _build_tables(documents: DataFrame, monthly_matches: DataFrame) -> StarSchema:
    unpivot_expr = "stack(2, true, home, away.teamId, false, away, home.teamId)"
    match_teams = documents.selectExpr(
        "match_id", "version", f"{unpivot_expr} AS (is_home, side, opponent_id)"
    ).withColumns({"team_id": col("side.teamId"), "team_name": col("side.name")})
    lineups = match_teams.selectExpr(
        "* EXCEPT (side)", "posexplode(side.players)"
    ).selectExpr(
        "* EXCEPT (pos, col)",
        "-pos AS earliness",
        "col.playerId AS player_id",
        "col.name AS player_name",
        "col.isFirstEleven AS is_starter",
    )
    key_cols = ["match_id", "player_id"]
    deduped_lineups = get_latest_records(
        lineups.dropna(subset="player_id"), key_cols, ["is_home", "earliness"]
    )
    player_events = documents.select(
        "match_id", explode("events.playerId").alias("player_id")
    )
    fixtures = latest_fixtures(monthly_matches, "starttime", "home_score", "away_score")
    matchups = documents.selectExpr(
        "match_id", "home.teamId AS home_team_id", "away.teamId AS away_team_id"
    )

    def build_dimension(df: DataFrame, entity: str) -> DataFrame:
        columns = [f"{entity}_id", f"{entity}_name"]
        order_cols = ["version", "is_home"]
        name_versions = df.select(*columns, *order_cols).dropna(subset=columns[0])
        return get_latest_records(name_versions, columns[:1], order_cols).select(
            columns
        )

    return StarSchema(
        teams=build_dimension(match_teams, "team"),
        players=build_dimension(deduped_lineups, "player"),
        matches=lookup_join(matchups, fixtures, ["match_id"])
        .withColumn("kickoff", parse_start(col("starttime")))
        .drop("starttime"),
        appearances=deduped_lineups.join(
            player_events.groupBy(key_cols).count(), key_cols, "left"
        ).selectExpr(
            *key_cols,
            "team_id",
            "opponent_id",
            "is_home",
            "is_starter",
            "zeroifnull(count) AS events",
        ),
    )
