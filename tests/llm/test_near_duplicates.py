"""Test near-duplicate grouping against brute force, and sketches against Jaccard similarity."""

import random
from itertools import combinations

import numpy as np
import pytest

from pitchlake.llm import arrays, near_duplicates, queries
from pitchlake.llm.components import connected_components
from pitchlake.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from pitchlake.llm.prefixes import prefix_filter_keys
from pitchlake.llm.sketches import sketch
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    sample_rows,
    table,
    words,
)
from tests.support import assert_same_rows, sample_folder


def reference_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    return components


def brute_force_clusters(rows, shingle_size):
    tokenized = [(text or "").encode().lower().split() for _, text in rows]
    shingle_sets = [
        {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, 1))
            if tokens
        }
        for tokens in tokenized
    ]
    edges = (
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if a and 100 * len(a & b) >= 80 * (len(a) + len(b) - len(a & b))
    )
    for i, component in reference_components(range(len(rows)), edges).items():
        min_doc_id = min(
            {rows[member][0] for member in component} - {None}, default=None
        )
        yield rows[i][0], len(shingle_sets[i]), min_doc_id, rows[i][0] == min_doc_id


def test_query_matches_brute_force(spark):
    expected = list(
        brute_force_clusters(sample_rows("sf0.001", "documents", "doc_id", "text"), 2)
    )
    assert_same_rows(
        queries.near_duplicate_groups(spark, sample_folder("sf0.001")), expected
    )


def test_groups_edge_cases_chains_and_sparse_cluster_with_small_blocks(spark):
    rng = random.Random(2)
    chain = words(300, "chain")
    long_text = generate_text(50_000, "long")
    versions = [words(150, "group")]
    for i in range(120):
        edited = rng.choice(versions[: 1 + i // 4]).copy()
        for word in words(rng.randint(1, 5), i):
            edited[rng.randrange(150)] = word
        versions.append(edited)
    versions += [chain[start : start + 100] for start in range(0, 200, 9)]
    # Jaccard similarity to the first text is exactly 80% for the second, just below for the third.
    boundary_words = words(104, "border")
    versions += [boundary_words, boundary_words[:84], boundary_words[21:]]
    texts = [
        *map(" ".join, versions),
        *EDGE_CASE_TEXTS * 2,
        "A b",
        "a\nB ",
        "a b c",
        long_text,
        f"{long_text} z",
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (5, texts[5]),
        (6, "same id"),
        (None, "a b"),
        (None, "no id"),
    ]

    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_bytes=20_000)
    )

    actual = [(r.doc_id, *r[-3:]) for r in collect_and_check_passthrough(grouped_df)]
    assert_same_rows(actual, brute_force_clusters(rows, 5))


def test_large_sparse_cluster_has_bounded_row_replication(spark, monkeypatch):
    rng = random.Random(4)
    original = words(150, "original")
    fillers = words(3, "fillers")
    versions = [original]
    for i in range(600):
        edited = rng.choice([original] * 9 + versions[-1:]).copy()
        for word in words(rng.randint(1, 7), i):
            edited[rng.randrange(150)] = rng.choice([word, word, rng.choice(fillers)])
        versions.append(edited)
    rows = list(enumerate(map(" ".join, versions)))
    row_counts = []
    original_verify = near_duplicates._verify

    def verify_spy(tiles, similarity):
        row_counts.append(tiles.count())
        return original_verify(tiles, similarity)

    monkeypatch.setattr(near_duplicates, "_verify", verify_spy)
    grouped_df = group_near_duplicates(
        documents(spark, rows), SimilarityConfig(block_bytes=20_000)
    )

    assert_same_rows(
        [(r.doc_id, *r[-3:]) for r in grouped_df.collect()],
        brute_force_clusters(rows, 5),
    )
    assert sum(row_counts) < 3 * len(rows)


def test_similar_sets_of_any_size_share_a_prefix_filter_key(spark):
    rng = random.Random(5)
    sets = [
        set(rng.sample(range(12), rng.randint(1, 11))) | {n // 2 + 12}
        for n in range(200)
    ]
    sets += [{200, 201, 202, 203}, {200, 201, 202, 203, 204}, {300}, {301}]
    component_ids = [rng.choice([None, 1, 1, 2]) for _ in range(200)] + [None] * 4
    rows = [
        (i, str(i // 7), component_ids[i], list(elements))
        for i, elements in enumerate(sets)
    ]
    prefix_keys = [set() for _ in sets]
    sets_df = table(
        spark, rows, "number int, block string, settled int, elements array<bigint>"
    )
    for i, prefix_key in prefix_filter_keys(
        sets_df.withColumn("key", sets_df.number), 80
    ).collect():
        prefix_keys[i].add(prefix_key)
    for (i, a), (j, b) in combinations(enumerate(sets), 2):
        connected = (
            component_ids[i] is not None and component_ids[i] == component_ids[j]
        )
        if 100 * len(a & b) >= 80 * len(a | b) and not connected:
            assert prefix_keys[i] & prefix_keys[j]


@pytest.mark.parametrize("size", [1, 5, 2000])
def test_sketches_fill_every_bin_and_estimate_similarity(size):
    rng, estimates = np.random.default_rng(size), []
    for _ in range(20):
        elements = rng.integers(2**63, size=4 * size).astype(np.uint64)
        sets = np.concatenate((elements[: 3 * size], elements[size:]))
        left, right = sketch(sets, arrays.lengths_to_offsets([3 * size] * 2), 240)
        assert max(left.max(), right.max()) < 2**64 - 1
        estimates.append((left == right).mean())
    assert (
        np.mean(estimates) == pytest.approx(0.5, abs=0.03) and np.std(estimates) < 0.05
    )


def test_connected_components_match_reference(spark):
    rng = random.Random(3)
    path = rng.sample(range(24), 24)
    edges = [
        *zip(path, path[1:]),
        (7, 7),
        *(rng.sample(range(100, 200), 2) for _ in range(50)),
    ]
    components = reference_components({node for edge in edges for node in edge}, edges)
    assert_same_rows(
        connected_components(table(spark, edges, "one bigint, other bigint")),
        [
            (node, min(component))
            for node, component in components.items()
            if node > min(component)
        ],
    )
