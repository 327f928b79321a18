"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the ``documents`` schema. See `pitchlake.llm` for the handling of nulls,
empty texts, duplicate rows and extra columns. Empty input produces empty output.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from pitchlake.llm.decontamination import drop_leaks
from pitchlake.llm.frames import pack_columns, settle
from pitchlake.llm.near_duplicates import drop_near_duplicates
from pitchlake.llm.pieces import SentencePieceModel, encode_pieces
from pitchlake.llm.queries import PIECE_MODEL, read_corpus_table, tokenizer_path
from pitchlake.llm.repeats import remove_repeats
from pitchlake.llm.toxicity import score_toxicity, train_toxicity
from pitchlake.session import build_session
from pitchlake.workspace import release_staged


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the data in ``sf_dir`` and drop documents scoring >= 0.7."""
    examples, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    scored = score_toxicity(_pack_row(docs), train_toxicity(examples, labels))
    return _unpack_row(scored.filter("predicted = 0"), col("row"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest id in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all duplicated passages of 200 bytes or more and update ``n_chars``.

    Documents reduced to whitespace are dropped. Documents without such passages are unchanged.
    """
    deduped = remove_repeats(_pack_row(docs)).filter(
        (size("repeats") == 0) | col("text").rlike(r"\S")
    )
    length = when(size("repeats") > 0, F.length("text")).otherwise(col("row.n_chars"))
    return _unpack_row(deduped, col("row").withField("n_chars", length))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and flag whether the ids decode to its text."""
    encoded = encode_pieces(
        docs, SentencePieceModel.load(tokenizer_path(PIECE_MODEL)), verify=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_per_group),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        previous_docs = docs
        docs = settle(stage_fn(spark, docs, sf_dir))
        release_staged(previous_docs)
    return docs


def _pack_row(docs: DataFrame) -> DataFrame:
    """Pack all columns except ``text`` into a ``row`` struct so operators cannot overwrite them."""
    return docs.select(pack_columns(docs, without="text").alias("row"), "text")


def _unpack_row(packed: DataFrame, row: Column) -> DataFrame:
    return packed.select(row.withField("text", col("text")).alias("row")).select(
        "row.*"
    )


if __name__ == "__main__":
    if len(sys.argv) != 3:
        raise SystemExit("usage: corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER")
    run(build_session(), sys.argv[1]).write.parquet(sys.argv[2])
