"""Word shingle sets and fast similarity sketches for a batch of texts.

Based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). Each pass hashes every
element to one of the sketch's bins, and a bin keeps the minimum value from the first pass that hits
it. A set is done once all its bins are filled, after O(t log t + size) steps for t bins. If a bin is
still empty after t passes, an extra pass assigns all elements to it. Two sketches match in a bin
with probability equal to the sets' Jaccard similarity, and the number of matches has the same
concentration bounds as t independent MinHashes.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from pitchlake.llm import arrays

_VALUE_BITS = 48
_EMPTY = np.uint64(2**64 - 1)


class PackedSets:
    """Integer sets stored in a flat array for computing exact intersection sizes."""

    def __init__(self, values: np.ndarray, offsets: np.ndarray):
        """Build sets from rows of arbitrary 64-bit integers, deduplicating within each row."""
        codes, self._universe = _dictionary_encode(values)
        members = np.sort(arrays.row_indices(offsets) << 32 | codes)
        members = members[np.diff(members, prepend=-1) != 0]
        self._members = members & 0xFFFFFFFF
        self._offsets = np.searchsorted(members, np.arange(len(offsets)) << 32)
        self.sizes = np.diff(self._offsets)

    def overlaps(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return the intersection size of set ``index`` with each set in ``other_indices``."""
        members = self._members[self._offsets[index] : self._offsets[index + 1]]
        sizes = self.sizes[other_indices]
        self._marks[members] = True
        hits = self._marks[
            self._members[arrays.concat_ranges(self._offsets[other_indices], sizes)]
        ]
        self._marks[members] = False
        return arrays.row_sums(hits, arrays.lengths_to_offsets(sizes))

    @cached_property
    def _marks(self) -> np.ndarray:
        return np.zeros(self._universe, bool)


class Shingles:
    """The ``width``-word shingles of a batch of texts. Shorter texts have one; empty texts have none."""

    def __init__(self, texts: pa.Array, width: int):
        words = arrays.split_words(texts)
        lengths = np.diff(words.offsets)
        pad_code = len(words.distinct)
        pad_lengths = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
        counts = np.maximum(lengths + pad_lengths - width + 1, 0)
        self._codes = np.insert(
            words.codes, np.repeat(words.offsets[1:], pad_lengths), pad_code
        )
        self._starts = arrays.concat_ranges(
            arrays.lengths_to_offsets(lengths + pad_lengths)[:-1], counts
        )
        self._distinct = words.distinct
        self._width = width
        self.offsets = arrays.lengths_to_offsets(counts)

    def identities(self) -> np.ndarray:
        """Return collision-free shingle ids, which are only comparable within this batch."""
        ids = np.zeros(len(self._starts), np.int64)
        bound = 1
        base = len(self._distinct) + 1
        for position in range(self._width):
            if bound * base >= 1 << 63:
                ids, bound = _dictionary_encode(ids)
            ids = ids * base + self._codes[position:][self._starts]
            bound = bound * base
        return ids

    def hashes(self) -> np.ndarray:
        """Return shingle hashes that are stable across batches."""
        words = arrays.python_list(self._distinct.cast(pa.binary()))
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, [*words, b""]), np.uint64
        )
        word_hashes = vocab_hashes[self._codes]
        hashes = np.zeros(len(self._starts), np.uint64)
        for position in range(self._width):
            hashes = hashes * 0x9E3779B97F4A7C15 + word_hashes[position:][self._starts]
        return hashes

    def set_hashes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened `hashes` of each text's distinct shingles, and the per-text offsets."""
        packed_ids = (
            arrays.row_indices(self.offsets) << 32
            | _dictionary_encode(self.identities())[0]
        )
        distinct, first_idx = np.unique(packed_ids, return_index=True)
        return self.hashes()[first_idx], np.searchsorted(
            distinct, np.arange(len(self.offsets)) << 32
        )

    def set_sizes(self) -> np.ndarray:
        """Return the number of distinct shingles in each text."""
        rows = map(np.sort, np.split(self.identities(), self.offsets[1:-1]))
        return np.int64(
            [len(row) - np.count_nonzero(row[1:] == row[:-1]) for row in rows]
        )


def sketch(hashes: np.ndarray, offsets: np.ndarray, num_bins: int) -> np.ndarray:
    """Return one sketch of ``num_bins`` values per set. Sketches of empty sets are not meaningful."""
    sizes = np.diff(offsets)
    sketches = np.full((len(sizes), num_bins), _EMPTY)
    seeds = arrays.mix64(np.arange(1, 2 * num_bins + 1, dtype=np.uint64))
    active_sets = np.flatnonzero(sizes)
    row_starts = arrays.row_indices(offsets) * num_bins
    for pass_idx, seed in enumerate(seeds):
        if not len(active_sets):
            break
        seeded_hashes = arrays.mix64(hashes ^ seed)
        bin_idx = (
            (((seeded_hashes >> 32) * num_bins) >> 32).view(np.int64)
            if pass_idx < num_bins
            else pass_idx - num_bins
        )
        values = (pass_idx << _VALUE_BITS) | (seeded_hashes & (2**_VALUE_BITS - 1))
        np.minimum.at(sketches.reshape(-1), row_starts + bin_idx, values)
        has_empty_bin = sketches[active_sets].max(axis=1) == _EMPTY
        if not has_empty_bin.all():
            active_mask = np.repeat(has_empty_bin, sizes[active_sets])
            active_sets = active_sets[has_empty_bin]
            hashes = hashes[active_mask]
            row_starts = row_starts[active_mask]
    return sketches


def band_buckets(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Return the LSH bucket for each set and band: a hash of the band's index and bin values."""
    banded = sketches.reshape(len(sketches), num_bands, -1)
    buckets = np.arange(num_bands, dtype=np.uint64)
    for row in range(banded.shape[2]):
        buckets = arrays.mix64(buckets) ^ banded[:, :, row]
    return buckets.view(np.int64)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, int]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.indices.to_numpy().astype(np.int64), len(encoded.dictionary)
