"""The store's naming scheme: ``TOURNAMENT/SEASON/yyyyMM/MATCH/events.json``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    left,
    length,
    lit,
    regexp_replace,
    split,
    try_element_at,
    when,
)

ARTIFACT_SUFFIX = "/events.json"

# Placeholder used in paths and URLs when the source lists a match without an id.
MISSING_ID = "None"


def format_match_id(match_id: Column) -> Column:
    """Format a match id for use in paths and URLs."""
    return coalesce(match_id.cast("string"), lit(MISSING_ID))


def folder(*segments: Column | str) -> Column:
    """Join path segments with '/', adding a trailing '/'. Returns null if any segment is null."""
    return concat(*(part for segment in segments for part in (segment, lit("/"))))


def match_path(season_prefix: Column, date: Column, match_id: Column) -> Column:
    """Build a match's directory path, without a trailing '/'."""
    season_dir = regexp_replace(season_prefix, r"/\z", "")
    return concat(folder(season_dir, date), format_match_id(match_id))


def is_artifact(path: Column) -> Column:
    """Return whether a path is an event document rather than a marker, backup or image."""
    return path.endswith(ARTIFACT_SUFFIX)


def artifact_path(match_dir: Column) -> Column:
    """Build the path to a match's event document."""
    return concat(match_dir, lit(ARTIFACT_SUFFIX))


def artifact_folder(path: Column) -> Column:
    """Return the match directory of an event document. This is the inverse of `artifact_path`."""
    return left(path, length(path) - len(ARTIFACT_SUFFIX))


def parent_name(path: Column) -> Column:
    """Return the second-to-last path segment: a prefix's season or an artifact's match id."""
    return try_element_at(split(path, "/"), lit(-2))


def parse_numeric_id(text: Column) -> Column:
    """Parse an id of 1 to 18 ASCII digits as a bigint. Returns null for any other id."""
    return when(text.rlike(r"^[0-9]{1,18}\z"), text.try_cast("bigint"))
