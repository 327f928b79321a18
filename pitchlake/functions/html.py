"""Minimal HTML parsing for captured pages: select options and script literals.

The patterns use possessive quantifiers, so they run without backtracking and in constant stack
space on pages of any length. Comments, script text and attribute values are never parsed as markup.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    get,
    left,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    struct,
    transform,
    when,
)

from pitchlake.functions.binding import let
from pitchlake.functions.json import QUOTED_STRING

_NAME_END = r"(?![^\s/>])"
_ATTRIBUTE_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_ATTRIBUTE_VALUE})?+"
_REST_OF_TAG = rf"{_NAME_END}(?:{_ATTRIBUTE})*+[\s/]*+>"
_COMMENT = r"<!--(?:[^-]++|-(?!->))*+(?:-->)?"


def _text_until_tags_pattern(tags: str) -> str:
    """Build a regex that matches text up to any of the given tags or the end of the input."""
    return rf"(?:[^<]+|<(?!(?i:{tags}){_NAME_END}))*+"


_SCRIPT = rf"<(?i:script){_REST_OF_TAG}({_text_until_tags_pattern('/script')})"
_SELECT = rf"<(?i:select){_REST_OF_TAG}{_text_until_tags_pattern('/?select')}"
_OPTION = (
    rf"<(?i:option){_REST_OF_TAG}{_text_until_tags_pattern('/?option|/?optgroup')}"
)
_ANY_TAG = rf"</?[a-zA-Z][^\s/>]*+{_REST_OF_TAG}"
_PLAIN_MARKUP = rf"(?:(?!<(?i:script){_NAME_END}){_ANY_TAG}|[^<]++)++"
_UP_TO_BRACE = rf"""\G(?:[^"'{{}}]++|{QUOTED_STRING})*+[{{}}]"""

# Consuming whole runs of clean text is about twice as fast as trying a match at every character.
_UP_TO_IRREGULAR_WHITESPACE = (
    r"\G((?:[!-~]+| (?=[!-~])|\P{IsWhite_Space})*+)\p{IsWhite_Space}+"
)

# HTML entities that occur in option values and labels. The ampersand must be decoded last.
_ENTITIES = {
    "&nbsp;|&#160;|&#[xX][aA]0;": " ",
    "&#47;|&#[xX]2[fF];": "/",
    "&apos;|&#39;|&#[xX]27;": "'",
    "&quot;": '"',
    "&amp;": "&",
}


def extract_select_options(html: Column, select_id: str) -> Column:
    """Extract the options of the first ``<select>`` with the given id.

    Returns ``array<struct<value, label>>``, or null if there is no such element.
    """
    markup = regexp_replace(html, f"{_COMMENT}|{_SCRIPT}|({_PLAIN_MARKUP})", "$2")
    selects = regexp_extract_all(markup, lit(_SELECT), 0)
    target = get(
        F.filter(selects, lambda select: extract_attribute(select, "id") == select_id),
        0,
    )
    return transform(
        regexp_extract_all(target, lit(_OPTION), 0),
        lambda option: struct(
            _decode_entities(extract_attribute(option, "value")).alias("value"),
            _decode_entities(regexp_replace(option, _ANY_TAG, "")).alias("label"),
        ),
    )


def extract_attribute(element: Column, name: str) -> Column:
    """Return an attribute value from the element's opening tag, or an empty string if absent."""
    name_re = rf"[\s/]*+(?i:{name})\s*+="
    value_re = r"""\s*+["']?+((?<=")[^"]*+|(?<=')[^']*+|[^\s>]*+)"""
    return regexp_extract(
        element, rf"^<\w++(?:(?!{name_re}){_ATTRIBUTE})*+{name_re}{value_re}", 1
    )


def extract_assigned_object(html: Column, variable: str) -> Column:
    """Extract the object literal assigned to ``variable`` in the first script that mentions it.

    Runs of Unicode whitespace are collapsed to one space. Returns null if no script mentions the
    variable, and an empty string if that script does not assign an object to it.
    """
    scripts = regexp_extract_all(html, lit(f"{_COMMENT}|{_SCRIPT}|{_PLAIN_MARKUP}"), 1)
    script = get(F.filter(scripts, lambda text: text.contains(variable)), 0)
    assignment_re = rf"\Q{variable}\E ?= ?(?=\{{)"
    parts = split(collapse_white_space(script), assignment_re, 2)
    return let(array_join(F.slice(parts, 2, 1), ""), _extract_first_object)


def collapse_white_space(text: Column) -> Column:
    """Replace each run of Unicode whitespace, including non-breaking spaces, with one space."""
    return regexp_replace(text, _UP_TO_IRREGULAR_WHITESPACE, "$1 ")


def _extract_first_object(code: Column) -> Column:
    """Truncate ``code`` after the brace matching its first one, or its last brace if unbalanced."""
    # The accumulator packs the nesting depth into the high 32 bits and the length into the low 32.
    depth_unit = 1 << 32

    def consume_chunk(acc: Column, chunk: Column) -> Column:
        delta = length(chunk) + when(chunk.endswith("{"), depth_unit).otherwise(
            -depth_unit
        )
        return when(acc.between(1, depth_unit - 1), acc).otherwise(acc + delta)

    chunks = regexp_extract_all(code, lit(_UP_TO_BRACE), 0)
    return left(
        code,
        (aggregate(chunks, lit(0).cast("bigint"), consume_chunk) % depth_unit).cast(
            "int"
        ),
    )


def _decode_entities(text: Column) -> Column:
    for entity, character in _ENTITIES.items():
        text = regexp_replace(text, entity, character)
    return text
