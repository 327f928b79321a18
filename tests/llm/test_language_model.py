"""Test the class-based model against reference counts, and exchange clustering for convergence."""

import math
import random
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from pitchlake.llm import queries
from pitchlake.llm.exchange import class_bigrams, cluster_words
from pitchlake.llm.language_model import ClusteringConfig, score_texts, build_lexicon
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    sample_rows,
    words,
)
from tests.support import assert_same_rows, sample_folder, settings

END = b" "


def tokens(text):
    return [*(text or "").encode().lower().split(), END]


def expected_base_columns(text, counts):
    doc_tokens, total = tokens(text), counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    base_score = math.fsum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in doc_tokens
    )
    return (
        len(doc_tokens),
        sum(token in counts for token in doc_tokens),
        total,
        base_score,
    )


def test_query_has_exact_counts_and_beats_unigram_baseline_on_held_out_data(spark):
    rows = sample_rows("sf0.001", "documents", "doc_id", "text")
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1 for doc_id, _ in rows
    }
    counts = Counter(
        token
        for doc_id, text in rows
        if not is_held_out[doc_id]
        for token in tokens(text)
    )
    scored = queries.language_model_scores(spark, sample_folder("sf0.001")).collect()
    assert_same_rows(
        [row[:6] for row in scored],
        [
            (doc_id, is_held_out[doc_id], *expected_base_columns(text, counts))
            for doc_id, text in rows
        ],
    )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_scores_match_reference_on_edge_cases_with_low_broadcast_limit(spark):
    rng = random.Random(0)
    word_groups = [words(12, seed) for seed in range(3)]
    texts = [
        " ".join(rng.choice(group) for group in word_groups * 4) for _ in range(80)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        "y" * 100,
        "y" * 100,
        " ".join([texts[0]] * 5000),
        "unseen words",
    ]
    rows = [*enumerate(texts), (1, texts[1]), (None, texts[2])]
    docs_df = documents(spark, rows)
    is_train = col("doc_id") < len(texts) - 2
    clustering = ClusteringConfig(classes=5, core_words=24, broadcast_words=5)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        lexicon = build_lexicon(
            docs_df.filter(is_train).select("text").fillna(""), clustering
        ).collect()
        scored = collect_and_check_passthrough(
            score_texts(docs_df, is_train, clustering=clustering)
        )

    train_docs = [
        tokens(text)
        for doc_id, text in rows
        if doc_id is not None and doc_id < len(texts) - 2
    ]
    counts = Counter(token for doc in train_docs for token in doc)
    assert {row.word.encode(): row["count"] for row in lexicon} | {
        END: len(train_docs)
    } == counts
    word_to_class = {row.word.encode(): row["class"] for row in lexicon} | {END: 0}
    assert sorted(
        tuple({word_to_class[word.encode()] for word in group}) for group in word_groups
    ) == [
        (2,),
        (3,),
        (4,),
    ]
    class_mass = np.array([0, 0.5, 0, 0, 0])
    bigram_counts = np.zeros((5, 5))
    for token, count in counts.items():
        class_mass[word_to_class[token]] += count + 0.5
    for left, right in (pair for doc in train_docs for pair in pairwise([END, *doc])):
        bigram_counts[word_to_class[left], word_to_class[right]] += 1
    transitions = (bigram_counts + 5 * class_mass / class_mass.sum()) / (
        bigram_counts.sum(axis=1, keepdims=True) + 5
    )

    def compute_probability(previous, token):
        class_id = word_to_class.get(token, 1)
        return (
            transitions[word_to_class.get(previous, 1), class_id]
            * (counts[token] + 0.5)
            / class_mass[class_id]
        )

    def score(text):
        return math.fsum(
            math.log10(compute_probability(*pair))
            for pair in pairwise([END, *tokens(text)])
        )

    assert sum(
        compute_probability(END, token) for token in [*counts, None]
    ) == pytest.approx(1)
    columns = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    assert_same_rows(
        [[row[column] for column in columns] for row in scored],
        [
            (doc_id, *expected_base_columns(text, counts), score(text))
            for doc_id, text in rows
        ],
    )


def test_all_words_are_unknown_with_empty_training_set(spark):
    (row,) = score_texts(documents(spark, [(1, "a b")]), lit(False)).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert row.perplexity == pytest.approx(2)


def test_clustering_converges_to_local_optimum():
    bigrams = np.random.default_rng(3).geometric(0.2, (14, 14)) - 1.0

    def log_likelihood(assignments):
        bigram_counts = class_bigrams(bigrams, assignments, 5)
        count_vectors = (
            bigram_counts.ravel(),
            bigram_counts.sum(axis=0),
            bigram_counts.sum(axis=1),
        )
        joint, left, right = (
            vec[vec > 0] @ np.log(vec[vec > 0]) for vec in count_vectors
        )
        return joint - left - right

    assignments = cluster_words(bigrams, classes=5, fixed=2, sweeps=50)
    assert assignments[:2].tolist() == [0, 1]
    for word_id in range(2, 14):
        for class_id in range(2, 5):
            reassigned = np.where(np.arange(14) == word_id, class_id, assignments)
            assert log_likelihood(reassigned) <= log_likelihood(assignments) + 1e-9
