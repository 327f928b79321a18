"""Test streaming Viterbi segmentation against the sentencepiece package and an exact search."""

import random
from itertools import cycle, islice

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from pitchlake.llm import queries
from pitchlake.llm.pieces import SentencePieceModel, decode_pieces, encode_pieces
from pitchlake.llm.viterbi import Segmenter
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_and_check_passthrough,
    documents,
    sample_rows,
    table,
    words,
)
from tests.support import assert_same_rows, sample_folder


@pytest.fixture(scope="module")
def model():
    return SentencePieceModel.load(queries.tokenizer_path(queries.PIECE_MODEL))


@pytest.fixture(scope="module")
def package():
    return SentencePieceProcessor(
        model_file=queries.tokenizer_path(queries.PIECE_MODEL)
    )


def test_query_token_ids_match_sentencepiece(spark, package):
    rows = sample_rows("sf0.001", "documents", "doc_id", "text")
    encoded = [(doc_id, package.encode(text)) for doc_id, text in rows]
    assert_same_rows(
        queries.sentencepiece_ids(spark, sample_folder("sf0.001")),
        [(doc_id, ids, len(ids), True) for doc_id, ids in encoded],
    )


def test_encoding_random_pieces_and_whitespace_matches_sentencepiece(model, package):
    rng = random.Random(0)
    pieces = [*model.ids, *" \n\t=-a😀\U0002a6d6" * 2000]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(30))) for _ in range(2000)]
    texts += [
        char * n + suffix
        for char in " =a"
        for n in range(70)
        for suffix in ("", "1", "x")
    ]
    ids = model.encode(pa.array(texts))
    assert ids.to_pylist() == package.encode(texts)
    assert model.decode(ids).cast(pa.string()).to_pylist() == texts


def test_unigram_segmentation_maximizes_score():
    rng = random.Random(1)
    for _ in range(200):
        pieces = ("".join(rng.choices("abc", k=rng.randint(1, 4))) for _ in range(15))
        scores = {piece: -float(rng.randint(1, 9)) for piece in pieces}
        weights = dict.fromkeys("abcd", min(scores.values()) - 10) | scores
        text, best_scores = "".join(rng.choices("aabbccd", k=60)), [0.0]
        for end in range(1, len(text) + 1):
            candidates = (piece for piece in weights if text.endswith(piece, 0, end))
            best_scores.append(
                max(
                    best_scores[end - len(piece)] + weights[piece]
                    for piece in candidates
                )
            )
        path = list(Segmenter(scores, by_merges=False).stream(text))
        assert "".join(path) == text and sum(map(weights.get, path)) == best_scores[-1]


def test_stream_emits_pieces_with_bounded_lookahead_on_infinite_word(model):
    consumed = []
    emitted_len = 0
    max_piece_len = max(map(len, model.scores))
    characters = (
        consumed.append(char) or char for char in cycle("".join(words(500, 0)))
    )
    for piece in islice(
        Segmenter(model.scores, by_merges=True).stream(characters), 5000
    ):
        emitted_len += len(piece)
        assert len(consumed) - emitted_len <= 2 * max_piece_len


def test_edge_case_rows_round_trip(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        "a ▁ b▁",
        "<s></s><0x41>",
        "".join(words(30_000, "no spaces")),
    ]
    rows = [*enumerate(texts), (3, "x"), (None, "y")]
    encoded_df = encode_pieces(documents(spark, rows), model)
    decoded = collect_and_check_passthrough(decode_pieces(encoded_df, model))
    assert_same_rows(
        [(r.doc_id, r.decoded) for r in decoded],
        [(doc_id, text or "") for doc_id, text in rows],
    )
    assert all(row.ids == [] for row in decoded if not row.text)


def test_decode_handles_nulls_control_tokens_and_invalid_utf8(spark, model, package):
    cases = [(None, ""), ([], ""), ([1, *package.encode("hi"), None, 2], "hi")]
    cases.append(([model.byte_ids[0xC3]], "\ufffd"))
    decoded_df = decode_pieces(
        table(spark, cases, "ids array<int>, expected string"), model
    )
    assert all(row.decoded == row.expected for row in decoded_df.collect())
