"""Parse month payloads: JSON with one month's fixtures under ``tournaments[0].matches``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    count,
    expr,
    flatten,
    inline,
    map_entries,
    map_filter,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from pitchlake.functions.json import (
    has_value,
    is_json,
    json_type,
    variant_map_to_struct_sql,
    with_json,
)
from pitchlake.functions.urls import DEFAULT_SITE, MONTH, Site, extract_url_month
from pitchlake.schemas import BODY_KEY, FIXTURE_FIELDS
from pitchlake.sources.tables import write_split_tables

# Match fields expected in every payload but excluded from all tables.
DROPPED_FIELDS = ("incidents", "bets")

TYPED_MATCH = f"struct<{FIXTURE_FIELDS}>"
UNTYPED_MATCH = "map<string, variant>"


def filter_month_payloads(bodies: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Filter ``bodies`` to responses fetched from a month URL."""
    return bodies.filter(site.is_kind(col("url"), MONTH))


def with_matches(
    payloads: DataFrame, element_type: str, output_col: str = "matches"
) -> DataFrame:
    """Parse the matches in ``body`` into ``output_col``, a nullable array of DDL ``element_type``.

    Also adds the ``is_object`` and ``has_tournaments`` flags, which explain why an array is null.
    """
    schema = f"tournaments array<struct<matches: array<{element_type}>>>"
    columns = {
        output_col: expr("get(_payload.tournaments, 0).matches"),
        "is_object": expr("_payload IS NOT NULL"),
        "has_tournaments": expr("coalesce(array_size(_payload.tournaments), 0) > 0"),
    }
    return (
        with_json(payloads, "body", schema, "_payload")
        .withColumns(columns)
        .drop("_payload")
    )


def with_fixtures(payloads: DataFrame) -> DataFrame:
    """Replace ``body`` with the parsed columns that the store persists.

    ``matches`` holds the typed fields and ``extras`` is a parallel array of any extra fields as
    variants. ``is_json`` distinguishes a payload with no matches from a malformed one.
    """
    known_fields = [*StructType.fromDDL(FIXTURE_FIELDS).names, *DROPPED_FIELDS]

    def get_extra_fields(match: Column) -> Column:
        return map_filter(
            match, lambda key, value: ~key.isin(known_fields) & has_value(value)
        )

    struct_expr = variant_map_to_struct_sql("match", FIXTURE_FIELDS)
    parsed = with_matches(payloads, UNTYPED_MATCH)
    return parsed.withColumns(
        {
            "matches": expr(f"transform(matches, match -> {struct_expr})"),
            "extras": transform("matches", get_extra_fields),
            "is_json": when(col("is_object"), True).otherwise(is_json(col("body"))),
        }
    ).drop("body", "is_object", "has_tournaments")


def extract_matches(bodies: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Return one typed row per match in each captured month payload."""
    return (
        with_matches(filter_month_payloads(bodies, site), TYPED_MATCH)
        .select(*BODY_KEY, extract_url_month(col("url")).alias("date"), "matches")
        .distinct()
        .selectExpr(*BODY_KEY, "date", "posexplode(matches) AS (match_pos, match)")
        .select(*BODY_KEY, "match_pos", "date", "match.*")
    )


def detect_schema_drift(bodies: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Report each observed match field and JSON type, with counts and first and last seen times."""
    field_types = transform(
        array_compact("matches"),
        lambda match: array_distinct(
            map_entries(transform_values(match, lambda _, value: json_type(value)))
        ),
    )
    return (
        with_matches(
            filter_month_payloads(bodies, site).dropDuplicates(BODY_KEY), UNTYPED_MATCH
        )
        .select(
            *BODY_KEY,
            "fetched_at",
            inline(flatten(field_types)).alias("field", "json_type"),
        )
        .groupBy(*BODY_KEY, "fetched_at", "field", "json_type")
        .count()
        .groupBy("field", "json_type")
        .agg(
            F.sum("count").alias("matches"),
            count("*").alias("payloads"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )


def validate_payloads(
    bodies: DataFrame, location: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Assign each payload a ``verdict`` and quarantine invalid payloads with their raw body.

    The loader itself is permissive; this check detects changes in the source format.
    """
    payloads = with_matches(filter_month_payloads(bodies, site), "struct<id: bigint>")
    has_expected_fields = " AND ".join(
        f"exists(array_compact(fields), match -> map_contains_key(match, '{name}'))"
        for name in DROPPED_FIELDS
    )
    validated = with_matches(payloads, UNTYPED_MATCH, "fields").selectExpr(
        *BODY_KEY,
        f"""CASE WHEN body IS NULL THEN 'no_body'
                 WHEN NOT is_object THEN 'bad_json'
                 WHEN NOT has_tournaments THEN 'no_tournaments'
                 WHEN coalesce(array_size(matches), 0) = 0 THEN 'no_matches'
                 WHEN NOT ({has_expected_fields}) THEN 'missing_column'
                 ELSE 'ok' END AS verdict""",
        "coalesce(array_size(matches), 0L) AS matches",
        "coalesce(array_size(filter(matches, match -> match.id IS NULL)), 0L) AS without_id",
        "body",
    )
    is_valid = col("verdict") == "ok"
    tables = write_split_tables(
        validated.withColumn("body", when(~is_valid, col("body"))).distinct(),
        location,
        when(is_valid, "accepted").otherwise("quarantine"),
        {"accepted": validated.drop("body").columns, "quarantine": validated.columns},
    )
    return tables["accepted"].unionByName(tables["quarantine"].drop("body"))
