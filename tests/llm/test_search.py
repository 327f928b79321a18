"""Test dual-tree search against brute-force pairwise scoring."""

import math
import random

import numpy as np
import pytest

from pitchlake.llm import queries
from pitchlake.llm.cover_tree import CoverTree, DualTreeSearch
from pitchlake.llm.search import quantise, top_k
from pitchlake.specifications import load_specification
from tests.llm.corpus import table
from tests.support import assert_matches_sql, assert_same_rows, sample_folder


def build_dual_tree_search(query_vectors, data_vectors, k):
    labels = (-1 - np.arange(len(query_vectors)), np.arange(len(data_vectors)))
    return DualTreeSearch(CoverTree(query_vectors), CoverTree(data_vectors), k, *labels)


def test_top_inner_products_query_matches_reference_sql(spark):
    folder = sample_folder("sf0.1")
    result_df = queries.top_inner_products(spark, folder)
    assert_matches_sql(result_df, folder, load_specification("llm/top_inner_products"))


@pytest.mark.parametrize("dimensions, spread", [(1, 3), (3, 2), (4, 10**9), (64, 1000)])
def test_search_is_exact_with_ties_and_large_scores(dimensions, spread):
    rng = np.random.default_rng(dimensions)
    query_vectors, data_vectors = (
        rng.integers(-spread, spread, (n, dimensions)) for n in (300, 1500)
    )
    search = build_dual_tree_search(query_vectors, data_vectors, 10)
    scores = query_vectors @ data_vectors.T
    expected = np.argsort(-scores, axis=1, kind="stable")[:, :10]
    assert (search.best == expected).all()
    assert (search.scores == np.take_along_axis(scores, expected, axis=1)).all()


def test_search_prunes_most_pairs_for_clustered_vectors():
    rng = np.random.default_rng(0)
    centres = rng.integers(-1000, 1000, (30, 32))
    points = centres[rng.integers(30, size=6000)] + rng.integers(-20, 20, (6000, 32))
    query_vectors = points[:1000]
    data_vectors = points[1000:]
    search = build_dual_tree_search(query_vectors, data_vectors, 5)
    assert (
        search.best
        == np.argsort(-query_vectors @ data_vectors.T, axis=1, kind="stable")[:, :5]
    ).all()
    assert search.compared < 0.3 * len(query_vectors) * len(data_vectors)


def test_top_k_handles_edge_cases_across_blocks(spark):
    rng = random.Random(0)
    valid_rows = [(n, [rng.randrange(-4, 4) / 8 for _ in range(3)]) for n in range(60)]
    valid_rows += [
        (60, []),
        (61, [-0.0625]),
        (62, [9.0] * 500),
        (5, [1.0] * 3),
        *[(63, [2.0])] * 3,
    ]
    invalid_rows = [
        (70, None),
        (71, [1.0, None]),
        (72, [math.nan]),
        (73, [-math.inf]),
        (None, [1.0]),
    ]
    embeddings_df = table(
        spark, valid_rows + invalid_rows, "vec_id bigint, embedding array<float>"
    )
    vectors_df = embeddings_df.withColumn("vector", quantise("embedding", 4))

    quantised = [
        (n, tuple(math.floor(4 * x) for x in vector)) for n, vector in valid_rows
    ]
    expected = []
    for query_id, query_vector in set(quantised):
        ranking = sorted(
            (-sum(map(int.__mul__, query_vector, v)), n)
            for n, v in quantised
            if n != query_id
        )
        expected += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(ranking[:4], 1)
        ]
    assert_same_rows(
        top_k(vectors_df, vectors_df, 4, query_block=30, data_block=9), expected
    )
    subset_df = vectors_df.filter("vec_id IN (60, 61)")
    assert_same_rows(top_k(subset_df, subset_df), [(60, 1, 61, 0), (61, 1, 60, 0)])
