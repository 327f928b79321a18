"""Streaming jobs for new match detection, fixture and event document upserts, and run progress."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr
from pyspark.sql.streaming import StreamingQuery

from pitchlake.extract.documents import document_schema
from pitchlake.extract.match_pages import match_pages, with_artifact
from pitchlake.extract.months import filter_month_payloads, with_matches
from pitchlake.functions.json import with_json
from pitchlake.functions.paths import artifact_path
from pitchlake.functions.urls import DEFAULT_SITE, Site, extract_url_month
from pitchlake.operators.keyed import lookup_join, not_in
from pitchlake.schemas import BODY_KEY, BODY_VERSION, TABLE_SCHEMAS
from pitchlake.sources.files import write_files
from pitchlake.sources.fixtures import open_current_fixtures
from pitchlake.sources.upsert import UpsertTable
from pitchlake.streaming.batches import cached, start
from pitchlake.streaming.ledger import SegmentedStateStore, TickRanges

_LISTING_KEY = ("season_id", "date", "match_id")
# Outcome precedence across a run's attempts: saved > failed > skipped.
_OUTCOME_RANKS = {"saved": 2, "skipped": 0, "failed": 1}


class NewMatches:
    """Emits each match found in a month payload but not in ``season_matches`` exactly once."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        captures: DataFrame,
        season_matches: DataFrame,
        site: Site = DEFAULT_SITE,
    ):
        self.location = location
        self.season_matches = season_matches
        self.site = site
        self.seasons = captures.filter("step = 'matches' AND season_id IS NOT NULL")
        self.announced = SegmentedStateStore(
            spark,
            f"{location}/announced",
            "season_id string, date string, match_id bigint, match_url string",
            tick="match_id",
        )

    def start(
        self, bodies_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of response bodies."""
        return start(
            filter_month_payloads(bodies_df, self.site),
            self.location,
            self.process,
            interval,
        )

    def process(self, payloads_df: DataFrame, batch_id: int) -> None:
        """Append the new matches found in a micro-batch of month payloads."""
        matches_df = (
            with_matches(payloads_df, "struct<id: bigint>")
            .select(
                "capture_id",
                extract_url_month(col("url")).alias("date"),
                explode("matches.id").alias("match_id"),
            )
            .dropna()
        )
        with cached(matches_df):
            seasons_df = self.seasons.filter(
                TickRanges(matches_df, "capture_id").holds("capture_id")
            )
            enriched_df = lookup_join(
                matches_df,
                seasons_df.select("capture_id", "season_id"),
                ["capture_id"],
                "inner",
            ).select(
                *_LISTING_KEY, self.site.match_url(col("match_id")).alias("match_url")
            )
            existing_df = self.season_matches.filter(
                TickRanges(matches_df, "match_id").holds("match_id")
            )
            with cached(
                not_in(enriched_df, existing_df, _LISTING_KEY)
            ) as new_matches_df:
                self.announced.append_new(new_matches_df, _LISTING_KEY, batch_id)

    def read(self) -> DataFrame:
        """Return all matches emitted so far."""
        return self.announced.read()


class FixtureUpsert:
    """Upserts incoming ``monthly_matches`` rows, keeping the latest record for each match."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.fixtures = open_current_fixtures(spark, f"{location}/fixtures")

    def start(
        self, fixtures_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of fixture rows."""
        return start(
            fixtures_df.filter("id IS NOT NULL"), self.location, self.process, interval
        )

    def process(self, fixtures_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of fixtures."""
        self.fixtures.upsert_batch(fixtures_df, batch_id)

    def read(self) -> DataFrame:
        """Return the current fixtures."""
        return self.fixtures.read()


class ArtifactUpsert:
    """Keeps each match's last fetched document, as ``artifacts/MATCH/events.json`` and in a table.

    Pages without a usable document go to ``quarantine`` and replace nothing.
    """

    def __init__(self, spark: SparkSession, location: str, site: Site = DEFAULT_SITE):
        self.location, self.site = location, site
        self.documents = UpsertTable(
            spark,
            f"{location}/documents",
            """match_id bigint, fetched_at timestamp_ntz, capture_id bigint, request_id string,
               event_count bigint, content string""",
            key=["match_id"],
            version=BODY_VERSION,
        )
        self.quarantine = SegmentedStateStore(
            spark,
            f"{location}/quarantine",
            f"{TABLE_SCHEMAS['response_bodies']}, verdict string",
            tick="capture_id",
        )

    def start(
        self, bodies_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of response bodies."""
        return start(
            match_pages(bodies_df, self.site), self.location, self.process, interval
        )

    def process(self, pages_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of match pages.

        Files are written before the table upsert, so a replay after a failed file write detects
        the same changed documents.
        """
        parsed_df = with_artifact(pages_df).withColumn(
            "body", expr("if(document_id IS NULL, body, NULL)")
        )
        with cached(parsed_df):
            invalid_df = parsed_df.filter("document_id IS NULL").selectExpr(
                *pages_df.columns,
                "if(verdict = 'ok', 'no_match_id', verdict) AS verdict",
            )
            self.quarantine.append_new(invalid_df, BODY_KEY, batch_id)
            valid_df = parsed_df.filter("document_id IS NOT NULL").selectExpr(
                "document_id AS match_id", *BODY_VERSION, "event_count", "content"
            )
            with cached(self.documents.changes(valid_df)) as changed_df:
                files_df = changed_df.withColumn(
                    "path", artifact_path(col("match_id").cast("string"))
                )
                write_files(files_df, f"{self.location}/artifacts")
                self.documents.upsert_batch(changed_df, batch_id)

    def read(self) -> DataFrame:
        """Return the source page key, home team and event count for each match."""
        schema = document_schema("home: struct<name: string>")
        return with_json(
            self.documents.read(), "content", schema, "document"
        ).selectExpr(
            "match_id",
            *BODY_KEY,
            "document.matchCentreData.home.name AS home_name",
            "event_count",
        )


class RunProgress:
    """Maintains saved, skipped and failed counts per run from a stream of audit rows.

    A later row can change a match's status, so the job tracks each match's highest-ranked outcome
    and each batch appends only the resulting count deltas.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.outcomes = SegmentedStateStore(
            spark,
            f"{location}/outcomes",
            "scrape_run_id string, season_id string, date string, match_id bigint, rank int",
            tick="shiftleft(bigint(hash(scrape_run_id)), 32) | zeroifnull(match_id) & 4294967295",
        )
        self.changes = SegmentedStateStore(
            spark,
            f"{location}/runs",
            """scrape_run_id string, saved bigint, skipped bigint, failed bigint,
               last_attempt_at timestamp_ntz""",
            tick="hash(scrape_run_id)",
        )

    def start(
        self, scrape_runs_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume the query on a stream of audit rows."""
        return start(scrape_runs_df, self.location, self.process, interval)

    def process(self, scrape_runs_df: DataFrame, batch_id: int) -> None:
        """Update run counts and match outcomes from a micro-batch of audit rows."""
        outcome_key = ["scrape_run_id", *_LISTING_KEY]
        outcomes_df = scrape_runs_df.groupBy(outcome_key).agg(
            expr("zeroifnull(int(max(is_scrapped)) + 1) AS rank"),
            expr("max(created_ts) AS last_attempt_at"),
        )
        with cached(outcomes_df):
            state_df = self.outcomes.before(
                batch_id, TickRanges(outcomes_df, self.outcomes.tick)
            )
            previous_ranks_df = state_df.groupBy(outcome_key).agg(
                F.max("rank").alias("before")
            )
            transitions_df = lookup_join(
                outcomes_df, previous_ranks_df, outcome_key, nulls_match=True
            ).fillna({"before": -1})
            delta_exprs = (
                f"int(greatest(rank, before) = {rank}) - int(before = {rank}) AS {status}"
                for status, rank in _OUTCOME_RANKS.items()
            )
            self.changes.append(
                _aggregate_run_totals(transitions_df.selectExpr("*", *delta_exprs)),
                batch_id,
            )
            self.outcomes.append(
                transitions_df.filter("rank > before").select(*outcome_key, "rank"),
                batch_id,
            )

    def read(self) -> DataFrame:
        """Return the current totals for each run."""
        return _aggregate_run_totals(self.changes.read())


def _aggregate_run_totals(deltas_df: DataFrame) -> DataFrame:
    return deltas_df.groupBy("scrape_run_id").agg(
        *(F.sum(status).alias(status) for status in _OUTCOME_RANKS),
        F.max("last_attempt_at").alias("last_attempt_at"),
    )
