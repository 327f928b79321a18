"""Select the responses that contain data, and join responses to their bodies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    min_by,
    octet_length,
    sha2,
    struct,
    when,
)

from pitchlake.functions.urls import (
    DEFAULT_SITE,
    LIVE,
    MONTH,
    URL_RULES,
    Site,
    extract_url_month,
)
from pitchlake.operators.keyed import lookup_join, only_in, salted_join
from pitchlake.schemas import BODY_KEY, ENTRY_KEY
from pitchlake.traffic.entries import (
    RESPONSE_RECEIVED,
    may_contain_any,
    extract_responses,
    responses,
)
from pitchlake.workspace import stage

ALL_KINDS = tuple(URL_RULES)
_ANCHOR_BYTES = (64, 32, 16, 8, 4, 2, 1, 0)


def may_be_data_response(kinds: Sequence[str]) -> Column:
    """Build a cheap pre-filter for log rows that may be responses of the given kinds."""
    return may_contain_any(*(URL_RULES[kind].word for kind in kinds)) & may_contain_any(
        RESPONSE_RECEIVED
    )


def extract_data_responses(
    log: DataFrame,
    *columns: str,
    kinds: Sequence[str] = ALL_KINDS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return responses of the given kinds, keeping duplicates.

    Each row has the entry key, ``url``, the requested columns and ``kind``.
    """
    return (
        extract_responses(log.filter(may_be_data_response(kinds)), "url", *columns)
        .withColumn("kind", site.kind(col("url")))
        .filter(col("kind").isin(*kinds))
    )


def data_responses(
    log: DataFrame,
    *columns: str,
    kinds: Sequence[str] = ALL_KINDS,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Return deduplicated `extract_data_responses` rows."""
    return extract_data_responses(log, *columns, kinds=kinds, site=site).distinct()


def mark_first_and_last(responses_df: DataFrame) -> DataFrame:
    """Flag the first and last `data_responses` row for each capture and kind."""
    responses_df = stage(responses_df)
    group_keys = ["capture_id", "kind"]
    bounds = responses_df.groupBy(*group_keys).agg(
        F.min("pos").alias("first"), F.max("pos").alias("last")
    )
    return lookup_join(responses_df, bounds, group_keys, "inner").selectExpr(
        *responses_df.columns, "pos = first AS is_first", "pos = last AS is_last"
    )


def deduplicate_month_responses(responses_df: DataFrame) -> DataFrame:
    """Keep the first `data_responses` row per capture and month, counting dropped duplicates."""
    return (
        responses_df.filter(col("kind") == MONTH)
        .withColumn("date", extract_url_month(col("url")))
        .filter("date IS NOT NULL")
        .groupBy("capture_id", "date")
        .agg(
            F.min("pos").alias("pos"),
            min_by("url", "pos").alias("url"),
            expr("count(*) - 1 AS duplicates"),
        )
    )


def get_captured_months(
    captures: DataFrame, log: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return `deduplicate_month_responses` rows for the matches step, with each month's path."""
    months = deduplicate_month_responses(data_responses(log, kinds=[MONTH], site=site))
    return lookup_join(
        months, captures.filter("step = 'matches'"), ["capture_id"], "inner"
    ).selectExpr(
        *months.columns,
        "concat(tournament_name, '/', season_id, '/', date) AS month_path",
    )


def join_response_bodies(
    log: DataFrame,
    bodies: DataFrame,
    *,
    urls: DataFrame | None = None,
    method: str = RESPONSE_RECEIVED,
    keep_text: bool = False,
) -> DataFrame:
    """Return responses that have a fetched body, with its size, digest and optionally its text.

    If ``urls`` is given, only responses matching its ``url`` column are kept. An inline body in the
    log entry takes precedence over the fetched one. Digests are computed before the join, so no
    body is shuffled unless ``keep_text`` is set.
    """

    def build_body_struct(body_col: str) -> Column:
        fields = [
            octet_length(body_col).cast("bigint").alias("body_bytes"),
            sha2(body_col, 256).alias("body_sha256"),
            *([col(body_col).alias("body")] if keep_text else []),
        ]
        return when(isnotnull(body_col), struct(*fields))

    columns = ["request_id", "url", "status", "mime_type"]
    responses_df = (
        extract_responses(log, *columns, "inline_body", method=method)
        .withColumn("inline_body", build_body_struct("inline_body"))
        .distinct()
    )
    if urls is not None:
        responses_df = only_in(responses_df, urls, ["url"])
    fetched_bodies = bodies.filter("body IS NOT NULL").select(
        *BODY_KEY, build_body_struct("body").alias("fetched")
    )
    return (
        lookup_join(responses_df, fetched_bodies.distinct(), BODY_KEY, "inner")
        .withColumn("chosen", coalesce("inline_body", "fetched"))
        .select(*ENTRY_KEY, *columns, "chosen.*")
    )


def find_url_substring_matches(log: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Join each month or match URL to the capture's responses whose URL is a substring of it.

    Comparing every response with every target would be quadratic in the capture size. Instead, a
    URL suffix of up to 64 bytes (its ``anchor``) is the join key. Each target is exploded into the
    substrings that match the width and last byte of an anchor in its capture; their number is
    linear in the target's length. An equi-join yields candidate pairs, which are then verified with
    a full substring check.
    """
    width_cases = " ".join(
        f"WHEN octet_length(url) >= {n} THEN {n}" for n in _ANCHOR_BYTES
    )
    responses_df = stage(
        responses(log, "url").selectExpr(
            "*",
            f"CASE {width_cases} END AS width",
            "substring(binary(url), octet_length(url) - width + 1, width) AS anchor",
        )
    )
    targets = (
        responses_df.filter(site.kind(col("url")).isin(MONTH, LIVE))
        .groupBy("capture_id", col("url").alias("target_url"))
        .agg(F.min("pos").alias("target"))
    )
    last_bytes_by_width = responses_df.groupBy("capture_id", "width").agg(
        expr("collect_set(substring(anchor, -1)) AS endings")
    )
    anchors_sql = """array_distinct(transform(
        filter(sequence(width, length(bytes)),
               stop -> array_contains(endings, substring(bytes, stop, least(width, 1)))),
        stop -> substring(bytes, stop - width + 1, width)))"""
    target_substrings = (
        lookup_join(
            targets.withColumn("bytes", expr("binary(target_url)")),
            last_bytes_by_width,
            ["capture_id"],
        )
        .filter("width <= length(bytes)")
        .selectExpr("capture_id", "target", f"explode({anchors_sql}) AS anchor")
    )
    candidates = salted_join(responses_df, target_substrings, ["capture_id", "anchor"])
    return (
        lookup_join(candidates, targets, ["capture_id", "target"], "inner")
        .filter("contains(target_url, url)")
        .selectExpr(
            "capture_id", "target_url", "pos", "url", "url = target_url AS is_equal"
        )
    )
