"""Captured page loads, from which each step of a run selects the pages it needs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, isnotnull

from pitchlake.functions.times import time_literal
from pitchlake.functions.urls import (
    DEFAULT_SITE,
    LIVE,
    MONTH,
    SEASON,
    Site,
    extract_url_month,
)
from pitchlake.operators.keyed import flag_presence, get_latest_records, only_in
from pitchlake.schemas import BODY_KEY
from pitchlake.sources.inputs import read_tables
from pitchlake.sources.tables import write_split_tables
from pitchlake.traffic.responses import extract_data_responses, may_be_data_response
from pitchlake.workspace import staging_folder

# The column that identifies the subject (tournament, season or match) of each step's captures.
_SUBJECT_COLUMN_BY_STEP = {
    "seasons": "tournament_name",
    "matches": "season_id",
    "events": "match_id",
}


@dataclass(frozen=True)
class CapturedTraffic:
    """Captures with their network log and response bodies.

    Each step passes in the captures it needs, and only their log entries are parsed. Each page is
    returned with the ``request_id`` of its first response that has a body, or null if none does.
    """

    captures: DataFrame
    log: DataFrame
    bodies: DataFrame
    site: Site = DEFAULT_SITE

    @classmethod
    def read(
        cls, spark: SparkSession, data_dir: str, site: Site = DEFAULT_SITE
    ) -> CapturedTraffic:
        """Read the raw tables from an input folder."""
        return cls(
            *read_tables(spark, data_dir, "captures", "network_log", "response_bodies"),
            site,
        )

    def newest(self, step: str, before: datetime | None = None) -> DataFrame:
        """Return the latest capture of each tournament, season or match, depending on the step."""
        subject_col = _SUBJECT_COLUMN_BY_STEP[step]
        captures = self.captures.filter((col("step") == step) & isnotnull(subject_col))
        if before:
            captures = captures.filter(col("captured_at") < time_literal(before))
        order_cols = ["captured_at", "capture_id"]
        return get_latest_records(
            captures.select(subject_col, *order_cols, "page_url"),
            [subject_col],
            order_cols,
        )

    def season_pages(self, pending_captures: DataFrame) -> DataFrame:
        """Return ``url`` and ``request_id`` for each pending capture with a season response."""
        agg_exprs = (
            "min_by(url, first) AS url",
            "min(served).request_id AS request_id",
        )
        return (
            self._urls(pending_captures, SEASON)
            .groupBy("capture_id")
            .agg(*map(expr, agg_exprs))
        )

    def month_pages(self, pending_captures: DataFrame) -> DataFrame:
        """Return the first month ``url`` and its request ID per pending capture and ``date``."""
        return (
            self._urls(pending_captures, MONTH)
            .groupBy("capture_id", extract_url_month(col("url")).alias("date"))
            .agg(*_page_agg_exprs("min_by", "first"))
            .filter("date IS NOT NULL")
        )

    def match_pages(self, pending_captures: DataFrame) -> DataFrame:
        """Return each pending capture's last match URL and request ID; earlier URLs are stale."""
        return (
            self._urls(pending_captures, LIVE)
            .groupBy("capture_id")
            .agg(*_page_agg_exprs("max_by", "last"))
        )

    def with_body(self, plan: DataFrame) -> DataFrame:
        """Replace ``request_id`` with ``body`` in a plan whose rows are distinct.

        Rows that already have a skip ``reason`` get a null body. So do rows with a missing response
        or body, whose reason is set to ``no_response`` or ``no_body``.

        Rows to process are staged separately from skipped rows. If there are few, Spark broadcasts
        them and drops unneeded bodies in the scan stage. No body is shuffled more than once.
        """
        missing_reason_sql = (
            "if(url IS NULL, 'no_response', if(request_id IS NULL, 'no_body', NULL))"
        )
        splits = write_split_tables(
            plan.withColumn("reason", coalesce("reason", expr(missing_reason_sql))),
            staging_folder(plan.sparkSession),
            expr("if(reason IS NULL, 'wanted', 'idle')"),
            dict.fromkeys(["wanted", "idle"], plan.columns),
        )
        bodies = self.bodies.filter("body IS NOT NULL").select(*BODY_KEY, "body")
        matched = (
            splits["wanted"].join(bodies, list(BODY_KEY)).dropDuplicates(plan.columns)
        )
        return matched.unionByName(splits["idle"], allowMissingColumns=True).drop(
            "request_id"
        )

    def _urls(self, pending_captures: DataFrame, kind: str) -> DataFrame:
        """Per capture and URL, return the first and last position and first request with a body."""
        log = only_in(
            self.log.filter(may_be_data_response([kind])),
            pending_captures,
            ["capture_id"],
        )
        responses = extract_data_responses(
            log, "request_id", kinds=[kind], site=self.site
        )
        return (
            flag_presence(
                responses, self.bodies.filter("body IS NOT NULL"), BODY_KEY, "has_body"
            )
            .groupBy("capture_id", "url")
            .agg(
                expr("min(pos) AS first"),
                expr("max(pos) AS last"),
                expr("min(struct(pos, request_id)) FILTER (WHERE has_body) AS served"),
            )
        )


def _page_agg_exprs(agg_func: str, order_col: str) -> list[Column]:
    return [
        expr(f"{agg_func}(url, {order_col}) AS url"),
        expr(f"{agg_func}(served.request_id, {order_col}) AS request_id"),
    ]
