"""Streaming Viterbi segmentation of text into vocabulary pieces.

Each character boundary stores a back pointer for the best path ending there. A later piece starts
at most one maximum piece length back, so only paths ending in that window survive. Once they all
converge on one boundary, the pieces before it are final and are flushed from the buffer.

For a unigram vocabulary, the best path has the highest total score. For a byte-pair (BPE)
vocabulary, scores are merge priorities, and a path is the BPE tokenization if and only if merging
reproduces every adjacent pair of pieces from its concatenated text (Berglund and van der Merwe,
"Formalizing BPE tokenization", 2023). Other transitions are invalid, leaving one path per boundary.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache, partial
from itertools import pairwise

_UNKNOWN_PENALTY = 10.0
_CACHE_SIZE = 1 << 17
_NEG_INF = -math.inf


class Segmenter:
    """Splits text into pieces. Each out-of-vocabulary character becomes its own piece."""

    def __init__(self, scores: Mapping[str, float], *, by_merges: bool):
        self._by_merges = by_merges
        self._longest = max(map(len, scores), default=1)
        unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        prefixes = {piece[:end] for piece in scores for end in range(len(piece))} | {""}
        memoize = lru_cache(_CACHE_SIZE)
        history = memoize(partial(_merge_history, scores))
        self._endings = memoize(partial(_endings, scores, unknown_score, prefixes))
        self._may_follow = memoize(partial(_survives_merging, scores, history))

    def stream(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces as they become final, checking convergence once per maximum piece length."""
        match_suffixes = self._endings
        is_valid_pair = self._may_follow
        by_merges = self._by_merges
        # Per boundary in the window: the last piece of its best path, and that path's score.
        pieces, path_scores = [""], [0.0]
        pending, next_check = "", self._longest
        for character in characters:
            pending, candidates = match_suffixes(pending + character)
            best_piece, best_score = character, _NEG_INF
            for piece, offset, score in candidates:
                if by_merges:
                    if is_valid_pair(pieces[offset], piece):
                        best_piece = piece
                        break
                elif path_scores[offset] + score > best_score:
                    best_piece = piece
                    best_score = path_scores[offset] + score
            pieces.append(best_piece)
            path_scores.append(best_score)
            if len(pieces) > next_check:
                boundary = _convergence_point(pieces, len(pending))
                yield from _backtrack(pieces, boundary)
                del pieces[:boundary], path_scores[:boundary]
                next_check = len(pieces) + self._longest
        yield from _backtrack(pieces, len(pieces) - 1)


def _endings(
    scores: Mapping[str, float], unknown_score: float, unfinished: set[str], recent: str
) -> tuple[str, tuple]:
    """Return the longest suffix that is a piece's proper prefix, and all that are whole pieces."""
    suffixes = [recent[start:] for start in range(len(recent) + 1)]
    return next(suffix for suffix in suffixes if suffix in unfinished), tuple(
        (suffix, -len(suffix), scores.get(suffix, unknown_score))
        for suffix in suffixes
        if suffix in scores or len(suffix) == 1
    )


def _survives_merging(
    scores: Mapping[str, float], history: Callable[[str], list], left: str, right: str
) -> bool:
    """Replay both pieces' merges by priority and check that no cross-boundary merge comes first."""
    if not (right_merges := history(right)) or not left:
        return bool(right_merges)
    left_merges = history(left)
    left_index = 0
    right_index = 0
    while True:
        left_score, _, left_symbol = left_merges[left_index]
        right_score, right_symbol, _ = right_merges[right_index]
        boundary_score = scores.get(left_symbol + right_symbol, _NEG_INF)
        if boundary_score > left_score and boundary_score >= right_score:
            return False
        if left_score < right_score:
            right_index += 1
        elif left_score > _NEG_INF:
            left_index += 1
        else:
            return True


def _merge_history(
    scores: Mapping[str, float], piece: str
) -> list[tuple[float, str, str]]:
    """List (score, first symbol, last symbol) before each merge; empty for an unreachable piece."""
    symbols, history = list(piece), []
    while len(symbols) > 1:
        pair_scores = [
            scores.get(left + right, _NEG_INF) for left, right in pairwise(symbols)
        ]
        best_index = pair_scores.index(max(pair_scores))
        if pair_scores[best_index] == _NEG_INF:
            return []
        history.append((pair_scores[best_index], symbols[0], symbols[-1]))
        symbols[best_index : best_index + 2] = [
            symbols[best_index] + symbols[best_index + 1]
        ]
    return [*history, (_NEG_INF, piece, piece)]


def _convergence_point(pieces: list[str], n_pending: int) -> int:
    """Return the last boundary shared by the paths to the final ``n_pending + 1`` boundaries."""
    heads = set(range(len(pieces) - 1 - n_pending, len(pieces)))
    while len(heads) > 1:
        rightmost = max(heads)
        heads.remove(rightmost)
        heads.add(rightmost - len(pieces[rightmost]))
    return heads.pop()


def _backtrack(pieces: list[str], boundary: int) -> list[str]:
    path = []
    while boundary:
        path.append(piece := pieces[boundary])
        boundary -= len(piece)
    return path[::-1]
