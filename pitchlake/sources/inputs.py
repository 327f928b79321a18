"""Input readers for the built-in queries: a directory of ``NAME.parquet`` tables, or a store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitchlake.schemas import TABLE_SCHEMAS
from pitchlake.sources.store import Store
from pitchlake.sources.tables import table_path
from pitchlake.workspace import exists

Source = str | Store


def resolve_store(spark: SparkSession, source: Source, name: str) -> Store | None:
    """Resolve a table's source (instance or path) to a Store, or None for a plain directory."""
    if isinstance(source, Store):
        return source
    store = Store(spark, source)
    return (
        store
        if not exists(spark, table_path(source, name)) and store.is_begun()
        else None
    )


def read_table(spark: SparkSession, source: Source, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    if store := resolve_store(spark, source, name):
        return store.current(name)
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(source, name))


def read_tables(spark: SparkSession, source: Source, *names: str) -> list[DataFrame]:
    """Read multiple input tables and return them in the given order."""
    return [read_table(spark, source, name) for name in names]
