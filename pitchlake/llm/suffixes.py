"""Blockwise suffix sorting with a difference cover, for the text within a single task.

Based on Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). Only a sample of
the suffixes is ranked up front. Any two suffixes reach sampled positions after a common shift of
less than `PERIOD`, which bounds the bytes read per comparison regardless of match length. The suffix
array is then produced one bucket at a time and is never fully materialized.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# A difference cover: every residue modulo PERIOD is the difference of two of its members.
PERIOD = 64
DIFFERENCE_COVER = (0, 1, 2, 5, 14, 16, 34, 42, 59)

_RESIDUES = np.arange(PERIOD)
_COVERED_AFTER = np.isin((_RESIDUES[:, None] + _RESIDUES) % PERIOD, DIFFERENCE_COVER)
_COMMON_SHIFT = (_COVERED_AFTER[:, None, :] & _COVERED_AFTER[None, :, :]).argmax(axis=2)
_SLOT = np.searchsorted(DIFFERENCE_COVER, _RESIDUES)


class SuffixSorter:
    """Sorts the suffixes of a byte string, padded with a 0xFF sentinel followed by zeros."""

    def __init__(self, data: np.ndarray):
        padded = np.concatenate(
            (data, np.uint8([0xFF]), np.zeros(2 * PERIOD, np.uint8))
        )
        self._eight_bytes = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
        sample = (
            np.arange(0, len(data) + 1, PERIOD)[:, None] + DIFFERENCE_COVER
        ).ravel()
        self._sample = sample[sample <= len(data)]
        # The extra entry gives rank 0 to every position past the end.
        self._ranks = np.zeros(len(self._sample) + 1, np.int64)
        self._rank_sample()

    def buckets(
        self, starts: np.ndarray, bucket_size: int = 1 << 16
    ) -> Iterator[np.ndarray]:
        """Yield the suffixes at ``starts`` in ascending order, about ``bucket_size`` at a time."""
        num_buckets = -(-len(starts) // bucket_size)
        splitters = self._sample[
            np.arange(1, num_buckets) * len(self._sample) // max(num_buckets, 1)
        ]
        yield from self._between(starts, splitters)

    def share_prefix(
        self, left: np.ndarray, right: np.ndarray, length: int
    ) -> np.ndarray:
        """Return the indices of the suffix pairs whose first ``length`` bytes are equal."""
        match_idx = np.arange(len(left))
        for depth in range(0, length, 8):
            width = min(8, length - depth)
            left_bytes, right_bytes = (
                self._bytes(side[match_idx] + depth, width) for side in (left, right)
            )
            match_idx = match_idx[left_bytes == right_bytes]
        return match_idx

    def _between(
        self, starts: np.ndarray, splitters: np.ndarray
    ) -> Iterator[np.ndarray]:
        if len(splitters):
            middle = len(splitters) // 2
            is_less = self._precede(starts, splitters[middle])
            yield from self._between(starts[is_less], splitters[:middle])
            yield from self._between(starts[~is_less], splitters[middle + 1 :])
        elif len(starts):
            yield self._sort_bucket(starts)

    def _sort_bucket(self, starts: np.ndarray) -> np.ndarray:
        """Sort by the first `PERIOD` bytes, then break ties with a vectorized quicksort on sample ranks."""
        order = self._sort_by_period(starts)
        while len(order.tied):
            suffixes = order.positions[order.tied]
            pivots = order.pivots()
            order.refine(np.sign(self._rank_difference(suffixes, pivots)) + 1, bits=2)
        return order.positions

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling.

        This works because a sampled position plus a multiple of `PERIOD` is also sampled.
        """
        order = self._sort_by_period(self._sample)
        prefix_length = PERIOD
        self._ranks[self._sample_index(order.positions)] = order.groups + 1
        while len(tied := order.tied):
            next_ranks = self._ranks[
                self._sample_index(order.positions[tied] + prefix_length)
            ]
            order.refine(next_ranks, bits=len(self._ranks).bit_length())
            self._ranks[self._sample_index(order.positions[tied])] = (
                order.groups[tied] + 1
            )
            prefix_length *= 2
        self._sample = order.positions

    def _sort_by_period(self, starts: np.ndarray) -> _PartialSuffixOrder:
        order = _PartialSuffixOrder(starts)
        width = (64 - len(starts).bit_length()) // 8
        for depth in range(0, PERIOD, width):
            if len(order.tied):
                order.refine(
                    self._bytes(order.positions[order.tied] + depth, width), 8 * width
                )
        return order

    def _precede(self, starts: np.ndarray, splitter: np.integer) -> np.ndarray:
        is_less = np.empty(len(starts), bool)
        tied = np.arange(len(starts))
        for depth in range(0, PERIOD, 8):
            suffix_bytes = self._bytes(starts[tied] + depth, 8)
            splitter_bytes = self._bytes(splitter + depth, 8)
            is_less[tied] = suffix_bytes < splitter_bytes
            tied = tied[suffix_bytes == splitter_bytes]
        is_less[tied] = self._rank_difference(starts[tied], splitter) < 0
        return is_less

    def _rank_difference(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        shift = _COMMON_SHIFT[left % PERIOD, right % PERIOD]
        left_idx = self._sample_index(left + shift)
        right_idx = self._sample_index(right + shift)
        return self._ranks[left_idx] - self._ranks[right_idx]

    def _sample_index(self, positions: np.ndarray) -> np.ndarray:
        index = positions // PERIOD * len(DIFFERENCE_COVER) + _SLOT[positions % PERIOD]
        return np.minimum(index, len(self._sample))

    def _bytes(self, positions: np.ndarray, width: int) -> np.ndarray:
        return self._eight_bytes[positions] >> 8 * (8 - width)


class _PartialSuffixOrder:
    """A partially sorted list of suffixes.

    ``groups`` maps each index to the first index of its tie group, and ``tied`` lists the indices
    in groups with more than one member.
    """

    def __init__(self, positions: np.ndarray):
        self.positions = positions.copy()
        self.groups = np.zeros(len(positions), np.int64)
        self.tied = np.arange(len(positions))

    def refine(self, keys: np.ndarray, bits: int) -> None:
        """Sort each tie group by a secondary key of at most ``bits`` bits."""
        tied = self.tied
        keys = self.groups[tied].astype(np.uint64) << bits | keys.astype(np.uint64)
        if (keys[1:] < keys[:-1]).any():
            sort_idx = np.argsort(keys)
            self.positions[tied], keys = self.positions[tied[sort_idx]], keys[sort_idx]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        self.groups[tied] = np.maximum.accumulate(tied * is_boundary[:-1])
        self.tied = tied[~(is_boundary[:-1] & is_boundary[1:])]

    def pivots(self) -> np.ndarray:
        """Return the pivot for each tied index: the middle suffix of its tie group."""
        groups = self.groups[self.tied]
        return self.positions[groups + np.bincount(groups)[groups] // 2]


def flag_repeated_starts(
    data: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position in ``starts`` whose next ``length`` bytes also occur at another start.

    Suffixes that share such a prefix are adjacent in the suffix array.
    """
    sorter = SuffixSorter(data)
    is_repeated = np.zeros(len(data), bool)
    previous = starts[:0]
    for bucket in sorter.buckets(starts):
        sorted_starts = np.concatenate((previous, bucket))
        match_idx = sorter.share_prefix(sorted_starts[:-1], sorted_starts[1:], length)
        is_repeated[sorted_starts[match_idx]] = is_repeated[
            sorted_starts[match_idx + 1]
        ] = True
        previous = bucket[-1:]
    return is_repeated
