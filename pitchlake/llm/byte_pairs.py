"""Encode batches of texts as token ids using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from pitchlake.llm import arrays
from pitchlake.llm.word_cache import WordCache

_WORDS_PER_CALL = 128
# Possible leading bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenizerFile:
    """A tokenizer stored as its JSON definition, so executors do not need a copy of the file."""

    definition: str

    @classmethod
    def load(cls, path: str) -> TokenizerFile:
        """Read a local tokenizer file."""
        return cls(Path(path).read_text(encoding="utf-8"))

    @property
    def greatest_id(self) -> int:
        """The maximum token id in the vocabulary."""
        return max(self._tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, without adding special tokens."""
        if not self._splits_at_words:
            return self._encode_whole(texts)
        data, offsets = arrays.byte_view(texts)
        return self._cache.encode(data, offsets, self._word_starts(data))

    def __getstate__(self) -> dict:
        return {"definition": self.definition}

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so the library uses only the core allocated to this task.
        ids = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in arrays.python_list(texts)
        ]
        offsets = arrays.lengths_to_offsets(list(map(len, ids)))
        return np.fromiter(chain.from_iterable(ids), np.int32), offsets

    def _word_starts(self, data: np.ndarray) -> np.ndarray:
        """Mark spaces that precede a word, where a byte-level tokenizer always starts a token."""
        return np.append((data[:-1] == ord(" ")) & self._begins_word[data[1:]], False)

    def _encode_words(self, words: list[bytes]) -> list[bytes]:
        """Encode words in batches, then split the ids per word using the token byte lengths."""
        data, offsets = arrays.byte_view(pa.array(words, pa.binary()))
        continues_batch = self._word_starts(data)[offsets[:-1]] & (np.diff(offsets) > 1)
        continues_batch[::_WORDS_PER_CALL] = False
        batches = arrays.binary_array(data, offsets[~np.append(continues_batch, False)])
        ids, _ = self._encode_whole(batches.cast(pa.string()))
        token_offsets = np.searchsorted(
            arrays.lengths_to_offsets(self._token_bytes[ids]), offsets
        )
        return arrays.python_list(arrays.binary_array(ids, token_offsets))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _splits_at_words(self) -> bool:
        """Whether this is plain byte-level BPE, which encodes each word independently."""
        config = json.loads(self.definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                map(model.get, ("continuing_subword_prefix", "end_of_word_suffix"))
            )
            and not any(
                token["lstrip"] or token["rstrip"] or " " in token["content"]
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _added_tokens(self) -> dict[int, bytes]:
        added_tokens = self._tokenizer.get_added_tokens_decoder()
        return {
            token_id: token.content.encode() for token_id, token in added_tokens.items()
        }

    @cached_property
    def _begins_word(self) -> np.ndarray:
        ambiguous_bytes = [
            *_WHITESPACE_LEAD_BYTES,
            *(token[0] for token in self._added_tokens.values()),
        ]
        return ~np.isin(np.arange(256), ambiguous_bytes)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocab = {
            token_id: token for token, token_id in self._tokenizer.get_vocab().items()
        }
        vocab |= self._added_tokens
        return np.int64(
            [len(vocab.get(token_id, "")) for token_id in range(max(vocab) + 1)]
        )

    @cached_property
    def _cache(self) -> WordCache:
        return WordCache(self._encode_words)
