"""Parse untrusted JSON into typed columns.

The same rules apply to logs, payloads and documents: the entire input must be a single JSON value,
and a field that is missing, NaN or of the wrong type becomes null without affecting other fields.
For duplicate keys, the last value is used.

``from_json`` alone is fast but ignores trailing text, coerces numbers to strings and drops a whole
array if one element has the wrong type. Parsing as a variant is exact but about three times slower.
Every input therefore takes the fast path first, and falls back to the exact parser only if it is
flagged as corrupt or a value may have been coerced.
"""

from __future__ import annotations

import uuid
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat,
    create_map,
    explode,
    expr,
    from_json,
    get,
    is_variant_null,
    isnan,
    left,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from pitchlake.functions.binding import let

# The input is wrapped in an array and followed by a sentinel, which the parser only reaches after a
# complete value. The key is random, so the input cannot close or reopen the envelope by injection.
_SENTINEL_KEY = f"k{uuid.uuid4().hex[:16]}"
_SENTINEL_JSON = f'{{"{_SENTINEL_KEY}":true}}'
_OPENING = f'{{"{_SENTINEL_KEY}":['
_CLOSING = f",{_SENTINEL_JSON}]}}"

# Matches a number, boolean, array, object or NaN that from_json has coerced to a string.
_NON_TEXT = r"^(?:[\[{]|(?:-?\d+(?:\.\d+)?(?:E[+-]?\d+)?|true|false)\z|\x22)"

# Variant types that may be cast to each Spark type.
_COMPATIBLE_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}

# JSON types keyed by the first two letters of the variant type. All other types are numbers.
_JSON_TYPES = {
    "VO": "null",
    "BO": "boolean",
    "ST": "string",
    "AR": "array",
    "OB": "object",
}

# Match a single- or double-quoted string, and all text up to an unquoted NaN that is not a key.
QUOTED_STRING = r""""(?:[^"\\]++|\\.)*+"|'(?:[^'\\]++|\\.)*+'"""
_UP_TO_BARE_NAN = rf"""\G((?:[^"'N]++|{QUOTED_STRING}|(?!\bNaN\b(?! ?:))N)*+)NaN"""


def with_json(
    df: DataFrame,
    source: str,
    fields: str,
    output_col: str,
    *,
    javascript: bool = False,
) -> DataFrame:
    """Parse the JSON column ``source`` into the struct ``output_col`` with DDL schema ``fields``.

    The struct is null unless the input is exactly one JSON object. Set ``javascript`` to allow
    unquoted keys and single quotes. Request only the fields you need, as the rest are skipped.
    """
    # Without this, the exact parser would reject input that the fast parser accepts.
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return df.withColumn(
        output_col, explode(expr(_parse_document_sql(source, fields, javascript)))
    )


def variant_map_to_struct_sql(variant_map: str, fields: str) -> str:
    """Build SQL that converts a map of variants to a struct with DDL schema ``fields``.

    Missing, NaN and wrongly typed values follow the rules in the module docstring.
    """

    def build_field_sql(field: StructField) -> str:
        value = f"try_cast({variant_map}['{field.name}'] AS {_variant_leaf_schema(field.dataType)})"
        return f"'{field.name}', {_let_sql(value, '_entry', _cast_variants_sql('_entry', field.dataType))}"

    entries = ", ".join(map(build_field_sql, StructType.fromDDL(fields)))
    return f"if({variant_map} IS NULL, NULL, named_struct({entries}))"


def has_value(value: Column) -> Column:
    """Return whether a variant is neither null nor NaN."""
    is_nan = (schema_of_variant(value) == "DOUBLE") & isnan(value.try_cast("double"))
    return ~(is_variant_null(value) | is_nan)


def is_json(text: Column) -> Column:
    """Return whether the text is exactly one JSON value of any type. Null input returns false."""
    return let(_reserialise(text, javascript=False), _is_fully_parsed)


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'null', 'boolean', 'number', 'string', 'array' or 'object'."""
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    return coalesce(type_map[left(schema_of_variant(value), lit(2))], lit("number"))


def to_ascii_json(literal: Column) -> Column:
    """Convert a JavaScript object literal to standard, ASCII-only JSON.

    Key order and values are preserved, except that NaN becomes null because JSON does not support
    it. Returns null if the literal cannot be fully parsed.
    """
    without_nan = when(
        literal.contains("NaN"), regexp_replace(literal, _UP_TO_BARE_NAN, "$1null")
    ).otherwise(literal)
    json_text = let(
        _reserialise(without_nan, javascript=True),
        lambda parsed: when(_is_fully_parsed(parsed), parsed[_SENTINEL_KEY][0]),
    )
    runs = regexp_extract_all(json_text, lit(r"[\x00-\x7f]+|[^\x00-\x7f]+"), 0)
    return array_join(transform(runs, _escape_non_ascii), "")


def _escape_non_ascii(run: Column) -> Column:
    escaped = to_json(array(run), {"writeNonAsciiCharacterAsCodePoint": "true"})
    return when(F.ascii(run) < 128, run).otherwise(btrim(escaped, lit('["]')))


def _parser_options(javascript: bool) -> dict[str, str]:
    allow_js_syntax = str(javascript).lower()
    return {
        "allowUnquotedFieldNames": allow_js_syntax,
        "allowSingleQuotes": allow_js_syntax,
        "allowNonNumericNumbers": "true",
        "columnNameOfCorruptRecord": "damaged",
    }


def _reserialise(text: Column, javascript: bool) -> Column:
    envelope = concat(lit(_OPENING), text, lit(_CLOSING))
    schema = f"{_SENTINEL_KEY} array<string>, damaged string"
    return from_json(envelope, schema, _parser_options(javascript))


def _is_fully_parsed(parsed: Column) -> Column:
    has_sentinel = (size(parsed[_SENTINEL_KEY]) == 2) & (
        get(parsed[_SENTINEL_KEY], 1) == _SENTINEL_JSON
    )
    return coalesce(parsed["damaged"].isNull() & has_sentinel, lit(False))


@cache
def _parse_document_sql(source: str, fields: str, javascript: bool) -> str:
    """Build SQL for a single-element array containing the parsed, typed document."""
    schema = StructType.fromDDL(fields)
    envelope = f"concat('{_OPENING}', {source}, '{_CLOSING}')"
    options = ", ".join(
        f"'{key}', '{value}'" for key, value in _parser_options(javascript).items()
    )
    element_type = StructType([*schema, StructField(_SENTINEL_KEY, BooleanType())])
    fast_schema = (
        f"{_SENTINEL_KEY} array<{element_type.simpleString()}>, damaged string"
    )
    exact_schema = (
        f"struct<{_SENTINEL_KEY}: array<{_variant_leaf_schema(element_type)}>>"
    )
    fast_sql = f"from_json({envelope}, '{fast_schema}', map({options}))"
    exact_sql = f"try_cast(from_json({envelope}, 'variant', map({options})) AS {exact_schema}).{_SENTINEL_KEY}"
    fast_document = f"get(_fast.{_SENTINEL_KEY}, 0)"
    coercion_check = _coercion_check_sql(fast_document, schema, "''", source) or "false"
    struct_args = ", ".join(
        f"'{name}', {fast_document}.`{name}`" for name in schema.names
    )

    def null_if_incomplete(pair: str, document: str) -> str:
        has_sentinel = (
            f"size({pair}) = 2 AND get({pair}, 1).{_SENTINEL_KEY} IS NOT NULL"
        )
        return f"if({has_sentinel} AND get({pair}, 0) IS NOT NULL, {document}, NULL)"

    return f"""
        transform(array({fast_sql}), _fast -> if(
            _fast.damaged IS NOT NULL OR {coercion_check},
            {_let_sql(exact_sql, "_exact", null_if_incomplete("_exact", _cast_variants_sql("_exact[0]", schema)))},
            {null_if_incomplete(f"_fast.{_SENTINEL_KEY}", f"named_struct({struct_args})")}))
    """


def _let_sql(value: str, name: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _coercion_check_sql(
    value: str, data_type: DataType, key: str, source: str
) -> str | None:
    """Build a SQL predicate that is true if from_json may have coerced part of ``value``.

    Returns None if coercion is not possible for ``data_type``.
    """
    match data_type:
        case StringType():
            # Cheap check: a string like "12.5" was not coerced if quoted after its key in the source.
            is_quoted = " OR ".join(
                f"""contains({source}, concat({key}, '"{colon}"', {value}, '"'))"""
                for colon in (":", ": ")
            )
            return f"if({value} RLIKE r'{_NON_TEXT}', NOT ({is_quoted}), false)"
        case DoubleType():
            # True for NaN and +/-Infinity, which from_json also accepts as quoted strings.
            return f"isnan({value} * 0D)"
        case ArrayType():
            item_check = _coercion_check_sql(
                "_item", data_type.elementType, key, source
            )
            return item_check and f"exists({value}, _item -> {item_check})"
        case MapType():
            item_check = _coercion_check_sql(
                "_item.value", data_type.valueType, "_item.key", source
            )
            has_duplicate_keys = (
                f"size(array_distinct(map_keys({value}))) < size({value})"
            )
            coerced = (
                f"exists(map_entries({value}), _item -> {item_check})"
                if item_check
                else "false"
            )
            return f"{has_duplicate_keys} OR {coerced}"
        case StructType():
            field_checks = (
                _coercion_check_sql(
                    f"{value}.`{field.name}`", field.dataType, f"'{field.name}'", source
                )
                for field in data_type
            )
            return " OR ".join(filter(None, field_checks)) or None
    return None


def _variant_leaf_schema(data_type: DataType) -> str:
    """Return the DDL for ``data_type`` with every scalar leaf type replaced by variant."""
    match data_type:
        case ArrayType():
            return f"array<{_variant_leaf_schema(data_type.elementType)}>"
        case MapType():
            return f"map<string, {_variant_leaf_schema(data_type.valueType)}>"
        case StructType():
            fields = (
                f"`{field.name}`: {_variant_leaf_schema(field.dataType)}"
                for field in data_type
            )
            return f"struct<{', '.join(fields)}>"
    return "variant"


def _cast_variants_sql(value: str, data_type: DataType) -> str:
    """Build SQL that casts each variant leaf of ``value`` to its type, or null if incompatible."""
    match data_type:
        case VariantType():
            return value
        case ArrayType():
            return f"transform({value}, _item -> {_cast_variants_sql('_item', data_type.elementType)})"
        case MapType():
            item_sql = _cast_variants_sql("_item", data_type.valueType)
            return f"transform_values({value}, (_key, _item) -> {item_sql})"
        case StructType():
            fields = ", ".join(
                f"'{field.name}', {_cast_variants_sql(f'{value}.`{field.name}`', field.dataType)}"
                for field in data_type
            )
            return f"if({value} IS NULL, NULL, named_struct({fields}))"
    type_name = data_type.simpleString()
    is_compatible = (
        f"schema_of_variant({value}) RLIKE '^({_COMPATIBLE_VARIANT_TYPES[type_name]})'"
    )
    cast_sql = f"if({is_compatible}, try_cast({value} AS {type_name}), NULL)"
    return f"nanvl({cast_sql}, NULL)" if type_name == "double" else cast_sql
