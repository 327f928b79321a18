"""Helpers for evaluating an expensive expression only once.

Catalyst inlines an expression at every reference, including in pushed-down filters, so without
these helpers a page could be scanned or parsed multiple times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, transform


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, preventing recomputation in later filters and projections."""
    return df.withColumn(name, explode(array(value)))
