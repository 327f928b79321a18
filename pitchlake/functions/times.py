"""Helpers for naive UTC timestamps, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, pmod, when

_EPOCH = datetime(1970, 1, 1)
_START_FORMAT = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def utc_now() -> datetime:
    """Return the current time as a naive UTC datetime."""
    return as_utc(datetime.now(UTC))


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be in UTC already."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


def time_literal(dt: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal in UTC."""
    return lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def parse_start(starttime: Column) -> Column:
    """Parse a kick-off time in strict ``yyyy-MM-ddTHH:mm:ss`` format. Returns null if invalid."""
    return when(starttime.rlike(_START_FORMAT), starttime.try_cast("timestamp_ntz"))


def has_happened(starttime: Column, as_of: datetime) -> Column:
    """Return whether a match started before ``as_of``.

    The result is true if the start time is null or empty, and null if it is malformed.
    """
    is_missing = starttime.isNull() | (starttime == "")
    return when(is_missing, True).otherwise(
        parse_start(starttime) < time_literal(as_of)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end - start`` in seconds as an exact decimal."""
    return (end - start).cast("decimal(19, 6)")


def from_epoch_millis(millis: Column) -> Column:
    """Convert Unix epoch milliseconds to a ``timestamp_ntz``."""
    return time_literal(_EPOCH) + expr("INTERVAL 1 MILLISECOND") * millis


def floor_millis(millis: Column, interval_millis: int) -> Column:
    """Round epoch milliseconds down to a multiple of ``interval_millis``."""
    return millis - pmod(millis, lit(interval_millis))
