"""Queries that run each corpus operator on a full table from a folder of ``NAME.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, octet_length, sha2, size

from pitchlake.llm.byte_pairs import TokenizerFile
from pitchlake.llm.decontamination import find_leaks
from pitchlake.llm.frames import text_or_empty
from pitchlake.llm.language_model import score_texts
from pitchlake.llm.main_text import extract_main_text
from pitchlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from pitchlake.llm.pieces import SentencePieceModel, encode_pieces
from pitchlake.llm.repeats import find_repeats, remaining_bytes
from pitchlake.llm.search import quantise, top_k
from pitchlake.llm.token_files import read_token_files, write_token_files
from pitchlake.llm.toxicity import score_toxicity, train_toxicity
from pitchlake.llm.url_filter import apply_url_rules
from pitchlake.sources.tables import create_small_table, table_path
from pitchlake.workspace import scratch_folder

__all__ = [
    "benchmark_leaks",
    "language_model_scores",
    "near_duplicate_groups",
    "page_texts",
    "repeated_passages",
    "sentencepiece_ids",
    "token_file_digests",
    "top_inner_products",
    "toxicity_scores",
    "url_verdicts",
]

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_PAIR_TOKENIZER = "byte_bpe_50k.json"

URL_RULES = (
    {"verdict": "block", "host": "net", "path": "/"},
    {"verdict": "allow", "host": "example.net", "path": "/en/"},
    {"verdict": "block", "host": "example.com", "path": "/de/"},
    {"verdict": "allow", "host": "org", "path": "/fr/"},
)
# Sites for adult content, advertising, gambling and spam, under each of the example domains.
BLOCKED_DOMAINS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)


def read_corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read an input table without enforcing a schema."""
    return spark.read.parquet(table_path(folder, name))


def tokenizer_path(name: str, tokenizers: str | None = None) -> str:
    """Return the path of a file in the ``tokenizers`` folder, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int) -> Column:
    """Flag rows where CRC-32 of the ``doc_id`` string modulo ``num_folds`` is 1. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(1)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by repeated 200-byte substrings and hash the remainder."""
    docs = find_repeats(read_corpus_table(spark, folder, "documents"))
    return docs.select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("bigint").alias("n_bytes"),
        expr(
            "aggregate(repeats, 0L, (sum, span) -> sum + span.end - span.start) AS n_removed"
        ),
        size("repeats").cast("bigint").alias("n_spans"),
        sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of two thirds of the ids."""
    docs, labels = (
        read_corpus_table(spark, folder, name) for name in ("documents", "labels")
    )
    model = train_toxicity(docs, labels.filter(~held_out(3)))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL using `URL_RULES`, or `BLOCKED_DOMAINS` if no rule matches."""
    rules = create_small_table(
        spark, URL_RULES, "verdict string, host string, path string"
    )
    blocklist = create_small_table(
        spark, [{"domain": name} for name in BLOCKED_DOMAINS], "domain string"
    )
    classified = apply_url_rules(
        read_corpus_table(spark, folder, "pages"), rules, blocklist
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's log probability under a class-based model trained on 80% of the ids."""
    docs = read_corpus_table(spark, folder, "documents")
    docs_with_split = docs.select("doc_id", held_out(5).alias("held_out"), "text")
    return score_texts(docs_with_split, training=~col("held_out"))


def sentencepiece_ids(
    spark: SparkSession, folder: str, tokenizers: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    model = SentencePieceModel.load(tokenizer_path(PIECE_MODEL, tokenizers))
    encoded = encode_pieces(
        read_corpus_table(spark, folder, "documents"), model, verify=True
    )
    return encoded.selectExpr(
        "doc_id", "ids", "bigint(size(ids)) AS n_tokens", "round_trip"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents using two-word shingles and an 80% similarity threshold."""
    docs = read_corpus_table(spark, folder, "documents")
    grouped = group_near_duplicates(docs, SimilarityConfig(shingle_words=2))
    return grouped.select("doc_id", "n_shingles", "component_id", "kept")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 matches among all embeddings for each one whose id is divisible by 100."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding", 1024).alias("vector"))
    return top_k(vectors.filter("vec_id % 100 = 0"), vectors, k=10)


def token_file_digests(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write all documents to token files, read them back and return their offsets and checksums."""
    location = location or scratch_folder(spark, "tokens")
    tokenizer = TokenizerFile.load(tokenizer_path(BYTE_PAIR_TOKENIZER, tokenizers))
    write_token_files(
        read_corpus_table(spark, folder, "documents"), location, tokenizer, end_id=2
    )
    stored_tokens = read_token_files(spark, location, packed=True)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = extract_main_text(read_corpus_table(spark, folder, "pages"))
    return pages.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars", "n_shared_lines"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and maximum similarity."""
    docs, items = (
        read_corpus_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, items).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "leaks.item_id AS item_ids",
        "zeroifnull(array_max(leaks.similarity)) AS similarity",
    )
