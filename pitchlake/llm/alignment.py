"""Longest common subsequence (LCS) in linear space, using Hirschberg's algorithm (1975)."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def longest_common_subsequence(
    source: Sequence[int], target: Sequence[int]
) -> list[int]:
    """Return the indices in ``source`` of an LCS with ``target``, in ascending order."""
    common = set(source).intersection(target)
    if not common:
        return []
    indices = [i for i, value in enumerate(source) if value in common]
    left, right = (
        np.array([v for v in seq if v in common]) for seq in (source, target)
    )
    return [indices[i] for i in _align(left, right, 0)]


def _align(left: np.ndarray, right: np.ndarray, offset: int) -> list[int]:
    min_length = min(len(left), len(right))
    if (left[:min_length] == right[:min_length]).all():
        return list(range(offset, offset + min_length))
    if len(left) == 1:
        return [offset] if left[0] in right else []
    mid = len(left) // 2
    forward = _lcs_lengths(left[:mid], right)
    backward = _lcs_lengths(left[mid:][::-1], right[::-1])
    split = int((forward + backward[::-1]).argmax())
    return _align(left[:mid], right[:split], offset) + _align(
        left[mid:], right[split:], offset + mid
    )


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row
