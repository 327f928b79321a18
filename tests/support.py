"""Shared test helpers for sample tables, DuckDB queries and result comparison."""

from __future__ import annotations

import math
import os
import re
import tempfile
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from pitchlake.session import build_session


def start_session() -> SparkSession:
    """Start a local session in a daylight-saving time zone to expose time zone dependencies."""
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "6g",
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="pitchlake-tests-"),
    }
    spark = build_session("local[*]", spark_conf)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings and restore them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def sample_folder(name: str) -> str:
    """Return the path to a sample dataset, such as 'sf0.01'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_duckdb_query(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over a folder's Parquet tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of each Parquet write in the block, including intermediate ones."""
    plans = []
    original_write = DataFrameWriter.parquet

    def record_and_write(writer, *args, **kwargs):
        plans.append(physical_plan(writer._df))
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", record_and_write):
        yield plans


def assert_scalable(*plans: str) -> None:
    """Assert that plans avoid cross/nested-loop joins, single partitions and row-at-a-time UDFs."""
    unscalable = (
        "CartesianProduct|BroadcastNestedLoopJoin|SinglePartition|BatchEvalPython"
    )
    for plan in plans:
        assert not re.findall(
            rf"{unscalable}|Coalesce 1\n(?!.*LocalTableScan)", plan
        ), plan


def assert_matches_sql(result_df: DataFrame, folder: str, sql: str) -> None:
    """Assert that the result has the same columns and rows as the SQL query, ignoring row order."""
    columns, rows = run_duckdb_query(folder, sql)
    assert result_df.columns == columns
    assert_same_rows(result_df, rows)


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a tolerance."""
    actual_rows = _sort_rows(actual)
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_rows(rows: DataFrame | Iterable) -> list[tuple]:
    def sort_key(row: tuple) -> list[str]:
        return [
            f"{value:.5f}" if isinstance(value, float) else repr(value) for value in row
        ]

    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
        key=sort_key,
    )


def _approx_equal(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other
