"""Streaming jobs for the network log: ingestion, hourly error rates and response-body joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from pyspark.sql.streaming import StreamingQuery

from pitchlake.functions.times import floor_millis, from_epoch_millis, seconds_between
from pitchlake.functions.urls import DEFAULT_SITE, LIVE, MONTH, Site
from pitchlake.operators.keyed import sum_by_key
from pitchlake.schemas import BODY_KEY, ENTRY_KEY, TABLE_SCHEMAS
from pitchlake.session import run_concurrently
from pitchlake.streaming.batches import cached, start
from pitchlake.streaming.ledger import SegmentedStateStore, TickRanges
from pitchlake.traffic.entries import is_response, parse_entries, extract_responses
from pitchlake.traffic.reports import response_count_exprs
from pitchlake.traffic.responses import extract_data_responses

_HOUR_MS = 3_600_000


class LogIngest:
    """Writes deduplicated responses to ``responses`` and malformed entries to ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.responses = SegmentedStateStore(
            spark,
            f"{location}/responses",
            """capture_id bigint, pos bigint, run_id string, event_timestamp bigint,
               request_id string, url string, status int""",
            tick="event_timestamp",
        )
        self.quarantine = SegmentedStateStore(
            spark,
            f"{location}/quarantine",
            TABLE_SCHEMAS["network_log"],
            tick="timestamp",
        )

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of log rows."""
        return start(log_df, self.location, self.process, interval)

    def process(self, log_df: DataFrame, batch_id: int) -> None:
        """Parse a micro-batch, append new responses and quarantine malformed entries."""
        entries_df = (
            parse_entries(log_df, "request_id", "url", "status")
            .filter(is_response() | ~col("readable"))
            .withColumn("message", expr("if(readable, NULL, message)"))
        )
        with cached(entries_df):
            responses_df = entries_df.filter("readable").selectExpr(
                *ENTRY_KEY,
                "run_id",
                "timestamp AS event_timestamp",
                "request_id",
                "url",
                "status",
            )
            malformed_df = entries_df.filter("NOT readable").select(log_df.columns)
            run_concurrently(
                log_df.sparkSession,
                lambda: self.responses.append_new(responses_df, ENTRY_KEY, batch_id),
                lambda: self.quarantine.append_new(malformed_df, ENTRY_KEY, batch_id),
            )

    def read(self) -> DataFrame:
        """Return all ingested responses."""
        return self.responses.read()


class ErrorRates:
    """Maintains response, error and throttling counts per UTC hour.

    Responses are deduplicated against earlier batches before aggregation, so late duplicates and
    replays are never double-counted.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self.seen = SegmentedStateStore(
            spark,
            f"{location}/seen",
            "capture_id bigint, pos bigint, timestamp bigint, status int",
            tick="timestamp",
        )
        self.hours = SegmentedStateStore(
            spark,
            f"{location}/hours",
            "hour bigint, responses bigint, errors bigint, throttled bigint",
            tick="hour",
        )

    def start(self, log_df: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the query on a stream of log rows."""
        return start(log_df, self.location, self.process, interval)

    def process(self, log_df: DataFrame, batch_id: int) -> None:
        """Deduplicate a micro-batch's responses and append their hourly counts."""
        with cached(extract_responses(log_df, "timestamp", "status")) as responses_df:
            new_responses_df = self.seen.append_new(responses_df, ENTRY_KEY, batch_id)
        hour = floor_millis(col("timestamp"), _HOUR_MS).alias("hour")
        self.hours.append(
            new_responses_df.groupBy(hour).agg(*response_count_exprs()), batch_id
        )

    def read(self) -> DataFrame:
        """Return hourly counts and error rates, including the current partial hour."""
        return sum_by_key(["hour"], self.hours.read()).select(
            from_epoch_millis(col("hour")).alias("hour_start"),
            "responses",
            "errors",
            "throttled",
            expr("errors / responses AS error_rate"),
        )


class ResponsePairing:
    """Joins month and match responses to bodies fetched within one hour of the response.

    State for both sides is sorted by event time. A joined row is emitted by the batch in which its
    second side arrives, by looking up the other side's state within one hour of the batch's rows.
    """

    def __init__(self, spark: SparkSession, location: str, site: Site = DEFAULT_SITE):
        self.location, self.site = location, site
        self.pairs = SegmentedStateStore(
            spark,
            f"{location}/pairs",
            """capture_id bigint, pos bigint, request_id string, url string, body_bytes bigint,
               lag_ms bigint, body string""",
            tick="capture_id",
        )
        self.responses = SegmentedStateStore(
            spark,
            f"{location}/responses",
            "capture_id bigint, pos bigint, request_id string, url string, timestamp bigint",
            tick="timestamp",
        )
        self.bodies = SegmentedStateStore(
            spark,
            f"{location}/bodies",
            "capture_id bigint, request_id string, fetched_at timestamp_ntz, body string",
            tick="(fetched_at - TIMESTAMP_NTZ '1970-01-01')::decimal(19, 6) * 1000",
        )

    def start(
        self, log_df: DataFrame, bodies_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or resume both streams as a single query so that they share a checkpoint."""
        responses_df = extract_data_responses(
            log_df, "request_id", "timestamp", kinds=[MONTH, LIVE], site=self.site
        )
        non_null_bodies_df = bodies_df.filter("body IS NOT NULL").drop("url")
        combined_df = responses_df.unionByName(
            non_null_bodies_df, allowMissingColumns=True
        )
        return start(combined_df, self.location, self.process, interval)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process a micro-batch containing both responses and bodies."""
        with cached(batch_df):
            responses_df = batch_df.filter("fetched_at IS NULL").drop(
                "kind", "fetched_at", "body"
            )
            bodies_df = batch_df.filter("fetched_at IS NOT NULL").select(
                *BODY_KEY, "fetched_at", "body"
            )
            new_responses_df, new_bodies_df = run_concurrently(
                batch_df.sparkSession,
                lambda: self.responses.append_new(responses_df, ENTRY_KEY, batch_id),
                lambda: self.bodies.append_new(bodies_df, BODY_KEY, batch_id),
            )
        response_ranges = TickRanges(
            new_responses_df, self.responses.tick, margin=_HOUR_MS
        )
        body_ranges = TickRanges(new_bodies_df, self.bodies.tick, margin=_HOUR_MS)
        candidate_bodies_df = self.bodies.before(batch_id, response_ranges).unionByName(
            new_bodies_df
        )
        joined_responses_df = new_responses_df.join(candidate_bodies_df, list(BODY_KEY))
        joined_bodies_df = new_bodies_df.join(
            self.responses.before(batch_id, body_ranges), list(BODY_KEY)
        )
        logged_at = from_epoch_millis(col("timestamp"))
        pairs_df = (
            joined_responses_df.unionByName(joined_bodies_df)
            .withColumn("lag", seconds_between(logged_at, col("fetched_at")) * 1000)
            .filter(F.abs("lag") <= _HOUR_MS)
            .selectExpr(
                *ENTRY_KEY,
                "request_id",
                "url",
                "bigint(octet_length(body)) AS body_bytes",
                "bigint(floor(lag)) AS lag_ms",
                "body",
            )
        )
        self.pairs.append(pairs_df, batch_id)

    def read(self) -> DataFrame:
        """Return all response-body pairs joined so far."""
        return self.pairs.read()
