"""Cache token ids per distinct word, for tokenizers whose tokens never cross word boundaries."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pitchlake.llm import arrays


class WordCache:
    """Caches words and their token ids (packed as 32-bit integers) in flat arrays."""

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Iterable[bytes]],
        max_bytes: int = 24 << 20,
    ):
        self._encode_words = encode_words
        self._max_bytes = max_bytes
        self._words = self._ids = pa.array([], pa.binary())
        self._uses = np.int32([])

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets. ``word_starts`` flags each word's first byte."""
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[: len(word_starts)] = word_starts
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = arrays.binary_array(data, bounds).dictionary_encode()
        ids, word_offsets = arrays.byte_view(
            self._look_up(words.dictionary).take(words.indices)
        )
        return ids.view(np.int32), word_offsets[np.searchsorted(bounds, offsets)] // 4

    def _look_up(self, words: pa.Array) -> pa.Array:
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        misses = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        new_ids = pa.array(self._encode_words(arrays.python_list(misses)), pa.binary())
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, new_ids])
        self._uses = np.append(
            self._uses + (word_indices >= 0), np.ones(len(misses), np.int32)
        )
        token_ids = self._ids.take(cache_indices)
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            self._forget()
        return token_ids

    def _forget(self) -> None:
        """Evict the half of the cache used by the fewest batches and halve the remaining counts."""
        retained_indices = np.argsort(-self._uses, kind="stable")[
            : len(self._uses) // 2
        ]
        self._words, self._ids = self._words.take(retained_indices), self._ids.take(
            retained_indices
        )
        self._uses = self._uses[retained_indices] // 2
