"""Test repeated passage detection and suffix sorting against brute-force references."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from pitchlake.llm import queries, suffixes
from pitchlake.llm.repeats import find_repeats, remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    sample_rows,
)
from tests.support import assert_same_rows, sample_folder, written_plans


def brute_force_repeat_masks(texts, window):
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        b[i : i + window] for b in encoded for i in range(len(b) - window + 1)
    )
    for data in encoded:
        mask = np.zeros(len(data), bool)
        for i in range(len(data) - window + 1):
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = True
        edges = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
        yield np.frombuffer(data, np.uint8), mask, list(zip(edges[::2], edges[1::2]))


def assert_spans_match_reference(spark, rows, **options):
    actual = collect_and_check_passthrough(
        find_repeats(documents(spark, rows), **options)
    )
    reference = brute_force_repeat_masks(
        [text for _, text in rows], options.get("window", 200)
    )
    assert_same_rows(
        [
            (row.doc_id, row.text, [tuple(span) for span in row.repeats])
            for row in actual
        ],
        [(*row, spans) for row, (_, _, spans) in zip(rows, reference)],
    )


def test_difference_cover_generates_all_residues():
    differences = {
        (a - b) % suffixes.PERIOD
        for a in suffixes.DIFFERENCE_COVER
        for b in suffixes.DIFFERENCE_COVER
    }
    assert differences == set(range(suffixes.PERIOD))


@pytest.mark.parametrize("size", [50, 10_000])
def test_buckets_form_the_suffix_array(size):
    rng = random.Random(1)
    noise = bytes(rng.choices(b"ab", k=300))
    for data in (
        b"",
        b"z",
        b"a" * 700,
        b"\0\xff" * 200 + b"\0" * 200,
        noise * 4 + noise[7:],
    ):
        sorter = suffixes.SuffixSorter(np.frombuffer(data, np.uint8))
        buckets = list(sorter.buckets(np.arange(len(data)), size))
        expected = sorted(range(len(data)), key=lambda offset: data[offset:] + b"\xff")
        assert [offset for bucket in buckets for offset in bucket] == expected
        assert all(len(bucket) <= 4 * size for bucket in buckets)


def test_repeated_passages_query_matches_brute_force(spark):
    doc_ids, texts = zip(*sample_rows("sf0.001", "documents", "doc_id", "text"))
    expected = [
        (
            doc_id,
            len(data),
            int(mask.sum()),
            len(spans),
            hashlib.sha256(data[~mask]).hexdigest(),
        )
        for doc_id, (data, mask, spans) in zip(
            doc_ids, brute_force_repeat_masks(texts, 200)
        )
    ]
    assert any(0 < removed < size for _, size, removed, *_ in expected)
    assert_same_rows(
        queries.repeated_passages(spark, sample_folder("sf0.001")), expected
    )


def test_find_repeats_handles_edge_cases_and_skewed_anchors(spark):
    line = generate_text(60, "line")
    window_text = "".join(random.Random(0).choices("abcdefgh", k=200))
    long_text = generate_text(40_000, "long")
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(30, n)}\n{line[: 90 + 9 * n]}\n{generate_text(30, -n)}"
            for n in range(1, 40)
        ),
        *(
            f"<{window_text}>",
            window_text,
            f"[{window_text[:199]}]",
            window_text[:100],
            window_text[100:],
        ),
        *("q" * 200, "r" * 201, "s" * 5000, "tuv" * 68, "wxyz" * 50 + "wxy"),
        long_text + long_text[100_000:100_300],
    ]
    duplicate_row = (7, generate_text(50, "twice"))
    assert_spans_match_reference(
        spark, [*enumerate(texts), duplicate_row, duplicate_row, (None, line)], crowd=2
    )


def test_skewed_segments_are_resplit_in_one_pass(spark):
    line = generate_text(40, "line")
    rows = [
        (n, f"{generate_text(30, n)}\n{line}\n{generate_text(30, -n)}")
        for n in range(1, 9)
    ]
    with written_plans() as plans:
        assert_spans_match_reference(spark, rows, crowd=2)
    udf_counts = [plan.count("ArrowEvalPython") for plan in plans]
    assert [count for count in udf_counts if count] == [1, 1, 1]


@pytest.mark.parametrize("window", [1, 13])
def test_find_repeats_handles_short_windows_in_repetitive_text(spark, window):
    rng = random.Random(window)
    texts = ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(60)]
    assert_spans_match_reference(
        spark, list(enumerate([*texts, "c"])), window=window, crowd=3
    )


def test_remove_repeats_respects_utf8_boundaries(spark):
    # The multibyte characters next to the passage differ between documents but share a UTF-8 byte.
    passage = generate_text(50, "shared")
    rows = [
        (1, f"one é{passage}é two"),
        (2, f"three ©{passage}è four"),
        (3, None),
        (4, "clean"),
    ]
    cleaned_df = remove_repeats(documents(spark, rows)).select("doc_id", "text")
    assert_same_rows(
        cleaned_df, [(1, "one  two"), (2, "three  four"), (3, None), (4, "clean")]
    )
