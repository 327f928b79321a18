"""Columns that follow the source: one per field that its matches turn out to have."""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, map_filter, when

from pitchlake.extract.months import (
    DROPPED_FIELDS,
    UNTYPED_MATCH,
    filter_month_payloads,
    with_matches,
)
from pitchlake.functions.json import has_value, json_type
from pitchlake.functions.urls import DEFAULT_SITE, Site
from pitchlake.schemas import BODY_KEY
from pitchlake.sources.tables import write_table
from pitchlake.workspace import release_staged, stage

# How many decimal digits each type holds exactly.
_DECIMAL_DIGITS, _DOUBLE_DIGITS = 38, 15


def write_dynamic_table(
    bodies: DataFrame, path: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Write the matches of all month payloads with one column of inferred type per field.

    Types are inferred over all payloads, as `widen` describes.
    """
    kept = map_filter("fields", lambda key, _: ~key.isin(*DROPPED_FIELDS))
    matches = stage(
        with_matches(
            filter_month_payloads(bodies, site).dropDuplicates(BODY_KEY), UNTYPED_MATCH
        )
        .selectExpr(*BODY_KEY, "posexplode(matches) AS (match_pos, fields)")
        .withColumn("fields", kept)
    )
    table = write_table(expand_variant_map(matches, "fields"), path)
    release_staged(matches)
    return table


def expand_variant_map(rows: DataFrame, column: str) -> DataFrame:
    """Replace a map column of variants by one column per key, of a type that loses no value.

    Numbers become bigint, else decimal, else double. Lists, objects and fields of mixed types stay
    variants, because their shapes can grow with the data. NaN is null, and a field that is only
    ever null is text. A key that clashes with another column, if only by case, gets a suffix.
    """
    types = dict(sorted(_infer_field_types(rows, column).collect()))
    others = rows.drop(column).columns
    names = _resolve_column_names(types, taken=others)
    present = rows.withColumn(
        column, map_filter(column, lambda _, value: has_value(value))
    )
    return present.select(
        *others,
        *(col(column)[key].cast(kind).alias(names[key]) for key, kind in types.items()),
    )


def _infer_field_types(rows: DataFrame, column: str) -> DataFrame:
    """Each key and the name of its type."""
    value = col("value")
    facts = (
        rows.select(explode(column))
        .withColumn("kind", when(has_value(value), json_type(value)))
        .selectExpr(
            "key",
            "kind",
            "kind = 'number' AND schema_of_variant(value) = 'DOUBLE' AS is_float",
            "if(kind = 'number' AND NOT is_float, ltrim('-', string(value)), NULL) AS digits",
        )
        .groupBy("key")
        .agg(
            expr("collect_set(kind) AS kinds"),
            expr("any(is_float) AS floats"),
            expr(
                "every(try_cast(digits AS bigint) IS NOT NULL OR digits IS NULL) AS integers"
            ),
            expr("zeroifnull(max(length(split_part(digits, '.', 1)))) AS whole"),
            expr("zeroifnull(max(length(split_part(digits, '.', 2)))) AS scale"),
        )
    )
    return facts.selectExpr(
        "key",
        f"""CASE WHEN size(kinds) = 0 THEN 'string'
                 WHEN size(kinds) > 1 OR kinds[0] IN ('array', 'object') THEN 'variant'
                 WHEN kinds[0] != 'number' THEN kinds[0]
                 WHEN floats THEN if(whole + scale <= {_DOUBLE_DIGITS}, 'double', 'variant')
                 WHEN integers THEN 'bigint'
                 WHEN whole + scale > {_DECIMAL_DIGITS} THEN 'variant'
                 ELSE format_string('decimal(%d,%d)', whole + scale, scale) END""",
    )


def _resolve_column_names(
    keys: Iterable[str], taken: Iterable[str]
) -> Mapping[str, str]:
    used = {"", *(name.lower() for name in taken)}
    names = {}
    for key in sorted(keys, key=lambda key: (key != key.lower(), key)):
        name = key
        while name.lower() in used:
            name = f"{name}_{zlib.crc32(key.encode()):08x}"
        used.add(name.lower())
        names[key] = name
    return names
