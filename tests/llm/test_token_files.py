"""Test token files against full-text encoding with the tokenizers library."""

import hashlib
import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from pitchlake.llm import arrays, queries
from pitchlake.llm.byte_pairs import TokenizerFile
from pitchlake.llm.token_files import read_token_files, write_token_files
from pitchlake.llm.word_cache import WordCache
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import assert_same_rows, sample_folder


def reference_token_ids(texts, tokenizer_name=queries.BYTE_PAIR_TOKENIZER):
    tokenizer = Tokenizer.from_file(queries.tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_token_files_round_trip_and_support_random_access(spark, tmp_path):
    doc_ids, texts = zip(*sorted(sample_rows("sf0.001", "documents", "doc_id", "text")))
    token_ids = [np.array([*ids, 2], "<u4") for ids in reference_token_ids(texts)]
    offsets = accumulate(map(len, token_ids), initial=0)
    folder = tmp_path / "tokens"
    assert_same_rows(
        queries.token_file_digests(spark, sample_folder("sf0.001"), str(folder)),
        zip(doc_ids, offsets, map(len, token_ids), map(zlib.crc32, token_ids)),
    )

    index = pq.read_table(folder / "index").sort_by("doc_id").to_pylist()
    assert index == sorted(index, key=lambda entry: (entry["shard"], entry["offset"]))
    dictionary = (folder / "dictionary.zdict").read_bytes()
    entry = index[77]
    shard = (folder / "shards" / entry["shard"]).read_bytes()
    assert shard[8:40] == hashlib.sha256(dictionary).digest()
    decompressor = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))
    frame = shard[entry["offset"] :][: entry["size"]]
    assert decompressor.decompress(frame) == token_ids[77].astype("<u2").tobytes()
    size_without_dictionary = sum(
        len(zstandard.compress(ids.astype("<u2").tobytes())) for ids in token_ids
    )
    assert sum(entry["size"] for entry in index) < 0.9 * size_without_dictionary


@pytest.mark.parametrize("name", [queries.BYTE_PAIR_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(0)
    parts = [
        *"    \n\n\t\r\x1c\x85\xa0\u2003\u3000a1.é😀<'",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    texts = ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(4000)]
    tokenizer = TokenizerFile.load(queries.tokenizer_path(name))
    expected = reference_token_ids(texts, name)
    for _ in ("new words", "remembered words"):
        assert (
            arrays.list_array(*tokenizer.encode(pa.array(texts))).to_pylist()
            == expected
        )


def test_word_cache_encodes_correctly_after_eviction():
    cache = WordCache(
        lambda words: [np.int32(list(w)).tobytes() for w in words], max_bytes=500
    )
    for seed in range(5):
        data, offsets = arrays.byte_view(
            pa.array([generate_text(9, seed), "", generate_text(9, 0)])
        )
        token_ids, token_offsets = cache.encode(data, offsets, data == ord(" "))
        assert (
            token_ids.tolist() == data.tolist()
            and token_offsets.tolist() == offsets.tolist()
        )


def test_token_files_handle_edge_cases_large_ids_and_dictionary_mismatch(
    spark, tmp_path
):
    rows = [
        (-5, generate_text(50_000, "long")),
        *enumerate(EDGE_CASE_TEXTS),
        (9, "a"),
        (9, "a"),
        (None, "last"),
    ]
    tokenizer = TokenizerFile.load(queries.tokenizer_path(queries.BYTE_PAIR_TOKENIZER))
    docs_df = documents(spark, rows[::-1])
    path = f"{tmp_path}/a folder"
    write_token_files(docs_df, path, tokenizer, end_id=70_000)
    # Simulate an orphaned shard from a failed task attempt.
    (tmp_path / "a folder/shards/00000000-lost.bin").write_bytes(b"TOK")

    token_ids = [
        [*ids, 70_000] for ids in reference_token_ids(text for _, text in rows)
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip((doc_id for doc_id, _ in rows), offsets, map(len, token_ids), token_ids)
    )
    assert_same_rows(read_token_files(spark, path), expected)
    assert_same_rows(
        read_token_files(spark, path, "doc_id IN (0, 4)"), [expected[1], expected[5]]
    )
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, path, tokenizer, end_id=2)
    (tmp_path / "a folder/dictionary.zdict").write_bytes(b"another dictionary")
    with pytest.raises(PythonException, match="dictionary"):
        read_token_files(spark, path).collect()
