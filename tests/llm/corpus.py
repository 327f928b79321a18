"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from pitchlake.sources.tables import create_small_table
from tests.support import sample_folder

# Names that collide with the operators' internal columns, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "key",
    "_key",
    "_other__key",
    "_found",
    "_value",
    "_identity",
    "row",
    "id",
    "a.b",
)
EDGE_CASE_TEXTS = (None, "", " \n\t", "x", "  A  b\x0b\x0cÉ\u00a0é \x00 😀 球\r\n")


def words(count: int, seed: object) -> list[str]:
    """Generate random words that are unlikely to overlap with those from another seed."""
    rng = random.Random(repr(seed))
    return [
        "".join(rng.choices("abcdefghiklmnoprstué", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object) -> str:
    return " ".join(words(count, seed))


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with `COLLIDING_COLUMNS` added."""
    columns = StructType.fromDDL(schema).names
    df = create_small_table(
        spark, [dict(zip(columns, row)) for row in rows], schema
    ).repartition(3)
    return df.select("*", *(lit("mine").alias(name) for name in COLLIDING_COLUMNS))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def collect_and_check_passthrough(df: DataFrame) -> list:
    """Collect the rows, asserting `COLLIDING_COLUMNS` are unchanged and column names are unique."""
    rows = df.collect()
    assert all(row[name] == "mine" for row in rows for name in COLLIDING_COLUMNS)
    assert len(set(df.columns)) == len(df.columns)
    return rows


def sample_rows(scale: str, table_name: str, *columns: str) -> list[tuple]:
    sample = pq.read_table(
        f"{sample_folder(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*sample.to_pydict().values()))
