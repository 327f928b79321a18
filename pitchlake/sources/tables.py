"""Helpers for reading and writing plain Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pitchlake.session import limit_listing_parallelism
from pitchlake.workspace import exists


def table_path(base_dir: str, name: str) -> str:
    """Return a table's path within an input directory. It may be a file or a directory."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_or_empty(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame with ``schema`` if it does not exist."""
    if not exists(spark, path):
        return empty_table(spark, schema)
    with limit_listing_parallelism(spark):
        return spark.read.schema(schema).parquet(path)


def empty_table(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Return an empty DataFrame that the optimiser can prune from joins and unions."""
    ddl = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return spark.sql(f"SELECT inline(CAST(NULL AS array<struct<{ddl}>>)) LIMIT 0")


def create_small_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few local rows, e.g. model parameters."""
    arrow_table = pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema))
    )
    return spark.createDataFrame(arrow_table, schema).coalesce(1)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if ``path`` already exists."""
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def write_split_tables(
    rows: DataFrame,
    location: str,
    target_table: Column,
    columns_by_table: Mapping[str, Sequence[str]],
) -> dict[str, DataFrame]:
    """Split rows into several new tables, such as valid and quarantined records, in one pass.

    ``target_table`` gives each row's destination and ``columns_by_table`` lists each table's
    columns. The tables are written to ``location/table=NAME`` and committed together.
    """
    routed_df = rows.withColumn("table", target_table)
    output_columns = []
    for name in rows.columns:
        tables_with_column = [
            table for table, columns in columns_by_table.items() if name in columns
        ]
        if tables_with_column:
            output_columns.append(
                when(col("table").isin(tables_with_column), col(name)).alias(name)
            )
    routed_df.select(*output_columns, "table").write.partitionBy("table").parquet(
        location
    )
    return {
        table: read_or_empty(
            rows.sparkSession, f"{location}/table={table}", rows.select(*columns).schema
        )
        for table, columns in columns_by_table.items()
    }
