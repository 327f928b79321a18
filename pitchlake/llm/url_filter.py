"""Allow or block URLs based on rules and a domain blocklist, using only DataFrame functions.

Each URL has a few candidate lookup keys: its host and parent domains, with or without a path
prefix. The keys of all URLs form the universe of a Bloom filter cascade (see `bloom`), which gives
exact membership tests for this corpus without a join. Pages are not shuffled, so host skew has no
cost. A join is only used as a fallback for lists with many millions of entries, whose cascade is
too large to send to every task.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from pitchlake.functions.binding import let
from pitchlake.llm.bloom import MAX_CASCADE_BYTES, BloomCascade, CascadeTooLarge
from pitchlake.llm.frames import join_results, derive_columns, digest, text_or_empty
from pitchlake.operators.keyed import only_in

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Entry types in ascending priority: blocklisted domain, allow rule, block rule.
_RULE_TYPES = ("domain", "allow", "block")


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame,
    url: str = "url",
    *,
    max_bytes: int = MAX_CASCADE_BYTES,
) -> DataFrame:
    """Add ``host``, ``path``, the applied ``rule`` (if any) and ``verdict`` (allow or block).

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule matches its host and all
    subdomains if its path is a prefix of the URL's. The longest match takes precedence; ties prefer
    block over allow, then the lexicographically greater rule. If no rule matches, a URL is blocked
    when its host or a parent domain is in the ``domain`` column of ``blocklist``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lower-cased,
    and the path from there to ``?`` or ``#``. A null URL or one without ``://`` has an empty host
    and path and is allowed. Entries with a null or empty host or an unknown verdict are ignored; a
    null path is treated as empty. ``max_bytes`` caps the cascade size without affecting the result.
    """
    entries = (
        rules.filter(col("verdict").isin("allow", "block"))
        .select(
            col("verdict").alias("kind"), "host", text_or_empty("path").alias("path")
        )
        .union(blocklist.select(lit("domain"), "domain", lit("")))
        .filter("host != ''")
        .withColumn("host", _lower_ascii(col("host")))
    )
    host_depths, path_lengths = entries.agg(
        collect_set(size(split("host", r"\."))), collect_set(length("path"))
    ).first()
    parsed_pages = pages.withColumns(extract_host_and_path(text_or_empty(url)))
    candidates = _candidate_rules(host_depths, path_lengths)
    url_hash = digest(concat("host", "path"))
    rule_keys = entries.select(_key(col("kind"), concat("host", "path")).alias("key"))
    universe = parsed_pages.select(
        url_hash.alias("address"), explode(candidates).alias("claim")
    )
    universe = universe.withColumn("key", _key(col("claim.kind"), col("claim.name")))
    try:
        cascade = BloomCascade.of(rule_keys, universe, max_bytes)
    except CascadeTooLarge:
        best_matches = (
            only_in(universe, rule_keys, ["key"])
            .groupBy("address")
            .agg(F.max("claim").alias("claim"))
            .selectExpr("address AS key", "claim.*")
        )
        return join_results(parsed_pages, url_hash, best_matches, _verdict_columns)
    matches = F.filter(
        candidates, lambda rule: cascade.contains(_key(rule["kind"], rule["name"]))
    )
    return derive_columns(parsed_pages, array_max(matches), _verdict_columns)


def extract_host_and_path(url: Column) -> dict[str, Column]:
    """Extract a URL's ``host`` and ``path``, as defined in `apply_url_rules`."""
    return {
        "host": _lower_ascii(regexp_extract(url, _HOST_AND_PATH, 1)),
        "path": regexp_extract(url, _HOST_AND_PATH, 2),
    }


def _candidate_rules(host_depths: list[int], path_lengths: list[int]) -> Column:
    """Build a URL's candidate rules per depth and path length, as structs that sort by priority."""

    def flat_map(values: list[int], func: Callable[[Column], Column]) -> Column:
        return flatten(transform(lit(sorted(values)).cast("array<int>"), func))

    def expand_rule_types(name: Column) -> Column:
        return array(
            *(
                struct(
                    lit(rule_type != "domain").alias("is_rule"),
                    length(name).alias("length"),
                    lit(priority).alias("force"),
                    name.alias("name"),
                    lit(rule_type).alias("kind"),
                )
                for priority, rule_type in enumerate(_RULE_TYPES)
            )
        )

    def build_candidates(depth: Column) -> Column:
        domain = call_function("substring_index", col("host"), lit("."), -depth)
        return flat_map(
            path_lengths,
            lambda n: let(concat(domain, left("path", n)), expand_rule_types),
        )

    return flat_map(host_depths, build_candidates)


def _verdict_columns(best: Column) -> dict[str, Column]:
    """Derive ``rule`` and ``verdict`` from a URL's best match, which is null if nothing matched."""
    return {
        "rule": when(best["is_rule"], best["name"]),
        "verdict": when(best["kind"] != "allow", "block").otherwise("allow"),
    }


def _key(rule_type: Column, name: Column) -> Column:
    return concat_ws(" ", rule_type, name)


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
