"""Log entry parsing. An entry is readable if its message is JSON with a ``params`` object."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    contains,
    count,
    expr,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_entries,
    transform_values,
    when,
)

from pitchlake.functions.json import json_type, variant_map_to_struct_sql, with_json
from pitchlake.schemas import ENTRY_KEY
from pitchlake.sources.tables import write_split_tables

REQUEST_WILL_BE_SENT = "Network.requestWillBeSent"
RESPONSE_RECEIVED = "Network.responseReceived"
LOADING_FINISHED = "Network.loadingFinished"
LOADING_FAILED = "Network.loadingFailed"

# Maps each column name to the path and type of its field in an entry's params.
PARAM_COLUMNS = {
    "request_id": "requestId string",
    "resource_type": "type string",
    "size_bytes": "encodedDataLength bigint",
    "request_url": "request.url string",
    "url": "response.url string",
    "status": "response.status int",
    "mime_type": "response.mimeType string",
    "inline_body": "response.responseBody string",
}

# The columns that every flattened entry has before its params are expanded.
FIXED_COLUMNS = ("event_timestamp", "level", "message", "method", "webview")


def may_contain_any(*substrings: str) -> Column:
    """Build a pre-filter, far cheaper than parsing, for messages that may contain any substring.

    Messages with a Unicode escape always pass, since the escape could encode part of a substring.
    """
    return reduce(
        or_, (contains("message", lit(substring)) for substring in [*substrings, "\\u"])
    )


def parse_entries(log: DataFrame, *columns: str) -> DataFrame:
    """Add ``readable``, ``method`` and the requested `PARAM_COLUMNS`; no other field is parsed."""
    schema = (
        f"message struct<method: string, params: struct<{_params_schema(columns)}>>"
    )
    return with_json(log, "message", schema, "entry").selectExpr(
        "* EXCEPT (entry)",
        "entry.message.params IS NOT NULL AS readable",
        "entry.message.method",
        *(
            f"entry.message.params.{PARAM_COLUMNS[name].split()[0]} AS {name}"
            for name in columns
        ),
    )


def is_response(method: str = RESPONSE_RECEIVED) -> Column:
    """Return whether an entry parsed with ``url`` is a response; never null."""
    return col("method").eqNullSafe(method) & isnotnull("url")


def extract_responses(
    log: DataFrame, *columns: str, method: str = RESPONSE_RECEIVED
) -> DataFrame:
    """Return each response's entry key and requested log or param columns, keeping duplicates."""
    param_cols = dict.fromkeys(
        ["url", *(name for name in columns if name in PARAM_COLUMNS)]
    )
    entries = parse_entries(log.filter(may_contain_any(method)), *param_cols)
    return entries.filter(is_response(method)).select(*ENTRY_KEY, *columns)


def responses(log: DataFrame, *columns: str) -> DataFrame:
    """Return deduplicated `extract_responses` rows. Only the selected columns are shuffled."""
    return extract_responses(log, *columns).distinct()


def flatten(log: DataFrame) -> DataFrame:
    """Deduplicate entries and extract common fields as columns and all ``params`` as variants.

    A param overrides the fixed column of the same name, even if its value is null. ``readable``
    distinguishes parsed entries from those that only have their raw ``message``.
    """
    schema = (
        "message struct<method: string, webview: string, params: map<string, variant>>"
    )
    fallback_cols = {
        "level": "level",
        "method": "entry.message.method",
        "webview": "entry.message.webview",
    }
    typed_fields = [
        *(f"{name} string" for name in fallback_cols),
        _params_schema(["request_id", "url", "status"]),
    ]
    entries = (
        with_json(log.dropDuplicates(ENTRY_KEY), "message", schema, "entry")
        .withColumn("params", col("entry.message.params"))
        .withColumn(
            "typed", expr(variant_map_to_struct_sql("params", ", ".join(typed_fields)))
        )
    )
    return entries.selectExpr(
        *ENTRY_KEY,
        "timestamp AS event_timestamp",
        *(
            f"if(map_contains_key(params, '{name}'), typed.{name}, {fallback}) AS {name}"
            for name, fallback in fallback_cols.items()
        ),
        "typed.requestId AS request_id",
        "typed.response.url AS response_url",
        "typed.response.status AS response_status",
        "array_size(map_keys(params)) AS param_count",
        "params",
        "run_id",
        "message",
        "params IS NOT NULL AS readable",
    )


def write_flattened(log: DataFrame, location: str) -> DataFrame:
    """Write and return the flattened entries, quarantining unreadable ones in a separate table."""
    flattened = flatten(log)
    tables = write_split_tables(
        flattened,
        location,
        when(col("readable"), "entries").otherwise("unreadable"),
        {
            "entries": flattened.drop("message", "readable").columns,
            "unreadable": [*ENTRY_KEY, "run_id", "event_timestamp", "message"],
        },
    )
    return tables["entries"]


def expand_params(flattened: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Expand the given param keys, as listed by `profile_param_keys`, into string columns."""
    params = col("params")
    columns = {key: params[key].cast("string") for key in keys}
    for key in columns.keys() & set(flattened.columns):
        fallback = col(key).cast("string")
        columns[key] = when(map_contains_key(params, key), columns[key]).otherwise(
            fallback
        )
    return flattened.withColumns(columns)


def profile_param_keys(log: DataFrame) -> DataFrame:
    """Count how often each param occurs per method, and how often it is null or nested."""
    schema = "message struct<method: string, params: map<string, variant>>"
    param_types = transform_values(
        "entry.message.params", lambda _, value: json_type(value)
    )
    entry_schemas = (
        with_json(log, "message", schema, "entry")
        .select(
            *ENTRY_KEY, "entry.message.method", map_entries(param_types).alias("shape")
        )
        .distinct()
    )
    return (
        entry_schemas.select("method", inline("shape"))
        .groupBy("method", col("key").alias("param"))
        .agg(
            count("*").alias("entries"),
            expr("count_if(value = 'null') AS null_values"),
            expr("count_if(value IN ('array', 'object')) AS nested_values"),
        )
        .withColumn("clashes", col("param").isin(*FIXED_COLUMNS))
    )


def _params_schema(columns: Iterable[str]) -> str:
    fields_by_parent = defaultdict(list)
    for name in columns or ["size_bytes"]:
        parent, _, field = PARAM_COLUMNS[name].rpartition(".")
        fields_by_parent[parent].append(field)
    top_level = fields_by_parent.pop("", [])
    nested = [
        f"{parent} struct<{', '.join(fields)}>"
        for parent, fields in fields_by_parent.items()
    ]
    return ", ".join(top_level + nested)
