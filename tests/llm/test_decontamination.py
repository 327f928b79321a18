"""Test leak detection against brute force, and SimHash and its index against their definitions."""

import math
import random
import re
from itertools import product

import pytest
from pyspark.sql.functions import col, lit

from pitchlake.llm import queries
from pitchlake.llm.decontamination import MatchConfig, find_leaks
from pitchlake.llm.simhash import HammingIndex, with_fingerprint
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    generate_text,
    sample_rows,
    table,
    words,
)
from tests.support import (
    assert_same_rows,
    physical_plan,
    sample_folder,
    settings,
    written_plans,
)

ITEM_SCHEMA = "item_id bigint, text string"


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def brute_force_leaks(text: str, items: dict[int, list[str]]) -> list[tuple]:
    """Compare every passage with every item. Assumes all item shingles are unique."""
    tokens, leaks = text.split(), []
    for item_id, item in items.items():
        offsets = {tuple(item[i : i + 5]): i for i in range(len(item) - 4)}
        hits = [
            (offsets.get(tuple(tokens[i : i + 5])), i) for i in range(len(tokens) - 4)
        ]
        span, matches = len(item) + 2 * math.ceil(len(item) / 4), []
        for start in range(len(tokens)):
            window_hits = [
                hit for hit in hits[start : start + span - 4] if hit[0] is not None
            ]
            if (similarity := len(dict(window_hits)) / len(offsets)) >= 0.8:
                item_offset, text_offset = min(window_hits)
                matches.append((item_id, similarity, max(text_offset - item_offset, 0)))
        leaks += sorted(matches, key=lambda match: (-match[1], match[2]))[:1]
    return leaks


def collect_leaks(
    spark, texts: list[str], items: dict[int, list[str]], config: MatchConfig
) -> dict:
    benchmark_df = table(
        spark,
        [(item_id, " ".join(item)) for item_id, item in items.items()],
        ITEM_SCHEMA,
    )
    leaks_df = find_leaks(documents(spark, enumerate(texts)), benchmark_df, config)
    return {row.text: list(map(tuple, row.leaks)) for row in leaks_df.collect()}


def make_texts_with_replacements(items: dict[int, list[str]]) -> list[str]:
    """Generate texts with one or two copies of an item, each with 1-3 adjacent words replaced."""
    rng, texts = random.Random(0), []
    for (length, item), count in product(items.items(), (1, 2, 3)):
        middle = length // 2
        random_pos = rng.randrange(length - count + 1)
        for positions in (
            [0],
            [middle],
            [random_pos],
            [middle, middle],
            [middle, random_pos],
        ):
            tokens = []
            for pos in positions:
                tokens += words(rng.randrange(40), rng.random())
                tokens += item[:pos] + words(count, rng.random()) + item[pos + count :]
            texts.append(" ".join(tokens + words(rng.randrange(3), rng.random())))
    return texts


def make_texts_with_insertions(items: dict[int, list[str]]) -> list[str]:
    """Generate texts with words inserted into an item, from one to more than fit in a passage."""
    rng, texts = random.Random(1), []
    for length, item in items.items():
        for count, pos in product(
            (1, 3, 5, length // 2, 3 * length), (length // 2, rng.randrange(1, length))
        ):
            prefix, suffix = (words(rng.randrange(20), rng.random()) for _ in range(2))
            texts.append(
                " ".join(
                    prefix + item[:pos] + words(count, "new") + item[pos:] + suffix
                )
            )
    return texts


def test_query_finds_sample_leaks_without_python_udfs(spark):
    def get_shingles(text):
        tokens = re.findall(r"[^\W_]+", text.lower())
        return set(zip(*(tokens[start:] for start in range(5))))

    with written_plans() as plans:
        result_df = queries.benchmark_leaks(spark, sample_folder("sf0.01"))
    assert not re.search(
        "Python|Pandas|Arrow", "".join(plans) + physical_plan(result_df)
    )
    benchmark = sample_rows("sf0.01", "benchmark", "item_id", "text")
    items = [(item_id, get_shingles(text)) for item_id, text in benchmark]
    expected = []
    for doc_id, text in sample_rows("sf0.01", "documents", "doc_id", "text"):
        shingles = get_shingles(text)
        leaked_ids = sorted(
            item_id
            for item_id, item in items
            if len(item & shingles) >= 0.8 * len(item)
        )
        expected.append((doc_id, bool(leaked_ids), leaked_ids))
    assert sum(row[1] for row in expected) > 10
    assert_same_rows(result_df.drop("similarity"), expected)


def test_sharded_index_handles_edge_cases_edits_and_templates(spark):
    lengths = (1, 2, 4, 9, 13, 19, 29, 39, 57, 77, 300)
    template = generate_text(40, "template")
    answers = [generate_text(5, ("answer", n)) for n in range(9)]
    items = {n: " ".join(f"{word}{n}" for word in words(n, n)) for n in lengths}
    items |= {1000 + n: f"{template} {answer}" for n, answer in enumerate(answers)}
    benchmark = [
        *items.items(),
        (9, items[9]),
        (None, items[9].upper()),
        (5, None),
        (6, "?!"),
    ]

    cases = [
        (text, [])
        for text in (*EDGE_CASE_TEXTS, f"{template} {generate_text(5, 'other')}")
    ]
    for n in lengths:
        leaks = [(item_id, 1.0, n % 7) for item_id in ([None, 9] if n == 9 else [n])]
        uppercased = items[n].upper().replace(" ", ",\n")
        cases.append(
            (f"{generate_text(n % 7, 'before')} {uppercased} {items[n]}", leaks)
        )
    edited = items[300].split()
    edited[150] = "changed"
    cases += [
        (" ".join(edited), [(300, 291 / 296, 0)]),
        (items[57].split(" ", 3)[3], [(57, 50 / 53, 0)]),
        (" ".join(items[57].split()[:40]), []),
        (" ".join(sorted(items[13].split())), []),
        (f"{template} {answers[2]}", [(1002, 1.0, 0)]),
        (f"{generate_text(20_000, 'long')} {items[19]}", [(19, 1.0, 20_000)]),
    ]
    rows = [(n % 5 or None, text) for n, (text, _) in enumerate(cases)]
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), written_plans() as plans:
        docs_df = documents(spark, rows + rows[-3:-1])
        leaks_df = find_leaks(
            docs_df,
            table(spark, benchmark, ITEM_SCHEMA),
            MatchConfig(broadcast_keys=1000),
        )
    assert re.findall(r"(\w+Join) \[slot", "".join(plans)) == ["BroadcastHashJoin"] * 2
    assert_same_rows(
        [
            (row.text, list(map(tuple, row.leaks)))
            for row in collect_and_check_passthrough(leaks_df)
        ],
        cases + cases[-3:-1],
    )


@pytest.mark.parametrize(
    "matching",
    [MatchConfig(), MatchConfig(index=HammingIndex(radius=0), broadcast_keys=1000)],
)
def test_leaks_with_replaced_words_match_brute_force(spark, matching):
    items = {n: words(n, n) for n in range(30, 61)}
    texts = make_texts_with_replacements(items)
    expected = {text: brute_force_leaks(text, items) for text in texts}
    assert 400 < sum(map(bool, expected.values())) < len(texts)
    assert collect_leaks(spark, texts, items, matching) == expected


def test_passage_window_tolerates_inserted_words(spark):
    items = {n: words(n, n) for n in range(30, 61)}
    expected = {
        text: brute_force_leaks(text, items)
        for text in make_texts_with_insertions(items)
    }
    assert 250 < sum(map(bool, expected.values())) < len(expected)
    item = items[41]
    with_insertion = words(7, "before") + item[:20] + words(5, "new") + item[20:]
    expected[" ".join(with_insertion)] = [(41, 33 / 37, 7)]
    expected[" ".join(item[-8:] + item)] = [(41, 1.0, 8)]
    assert collect_leaks(spark, list(expected), items, MatchConfig()) == expected


@pytest.mark.parametrize("widest", [1, 47])
def test_fingerprints_are_bitwise_majorities(spark, widest):
    rng = random.Random(widest)
    rows = []
    expected = []
    for size in range(1, widest + 1, 2):
        hashes = [rng.getrandbits(64) for _ in range(size + 5)]
        votes = [
            sum(value >> bit & 1 for value in hashes[2 : 2 + size]) for bit in range(64)
        ]
        rows.append((list(map(signed, hashes)), 2, size))
        expected.append(
            (size, signed(sum((2 * n > size) << bit for bit, n in enumerate(votes))))
        )
    windows_df = table(spark, rows, "hashes array<bigint>, start int, size int")
    assert_same_rows(
        with_fingerprint(windows_df, widest).select("size", "fingerprint"), expected
    )


@pytest.mark.parametrize("index", [HammingIndex(), HammingIndex(radius=8, blocks=3)])
def test_fingerprints_within_radius_share_a_join_key(spark, index):
    rng, rows = random.Random(0), []
    for pair_id, distance in enumerate(list(range(index.radius + 2)) * 200):
        left = rng.getrandbits(64)
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), distance))
        rows.append(
            (pair_id, signed(left), signed(left ^ flip_mask), distance <= index.radius)
        )
    left, right = col("one"), col("other")
    pairs_df = table(spark, rows, "pair int, one bigint, other bigint, near boolean")
    assert pairs_df.where(index.within_radius(left, right) != col("near")).isEmpty()

    variants_df = index.with_slots(pairs_df, right, lit(3), varied=True).select(
        "pair", "slot"
    )
    assert variants_df.count() == len(rows) * index.slots_each(varied=True)
    two_tables_df = pairs_df.selectExpr("pair", "one", "explode(array(3, 4)) AS number")
    exact_df = index.with_slots(two_tables_df, left, col("number"), varied=False)
    candidates = exact_df.join(variants_df, ["pair", "slot"]).collect()
    assert {row.pair for row in candidates} >= {
        pair_id for pair_id, _, _, near in rows if near
    }
    assert {row.number for row in candidates} == {3}
