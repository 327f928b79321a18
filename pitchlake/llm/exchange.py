"""Word clustering with the exchange algorithm, on a bigram count matrix of bounded size.

Based on Brown et al., "Class-based n-gram models of natural language" (1992), and Martin, Liermann
and Ney, "Algorithms for bigram and trigram word clustering" (1998).
"""

from __future__ import annotations

import numpy as np


def cluster_words(
    bigrams: np.ndarray, classes: int, fixed: int, sweeps: int
) -> np.ndarray:
    """Assign each word a class so that no single reassignment improves the class bigram likelihood.

    Words should be sorted by descending frequency. The first ``fixed`` words each stay in their own
    class. The search stops after at most ``sweeps`` passes, even if it has not converged.
    """
    words = np.arange(len(bigrams))
    assignments = np.where(
        words < fixed, words, fixed + (words - fixed) % (classes - fixed)
    )
    pair_counts = class_bigrams(bigrams, assignments, classes)
    for _ in range(sweeps):
        previous_assignments = assignments.copy()
        for word in words[fixed:]:
            self_count = bigrams[word, word]
            left_counts = np.bincount(assignments, bigrams[:, word], classes)
            right_counts = np.bincount(assignments, bigrams[word], classes)
            left_counts[assignments[word]] -= self_count
            right_counts[assignments[word]] -= self_count
            _update_bigram_counts(
                pair_counts, assignments[word], -left_counts, -right_counts, -self_count
            )
            assignments[word] = (
                fixed
                + _likelihood_gains(pair_counts, left_counts, right_counts, self_count)[
                    fixed:
                ].argmax()
            )
            _update_bigram_counts(
                pair_counts, assignments[word], left_counts, right_counts, self_count
            )
        if (assignments == previous_assignments).all():
            break
    return assignments


def class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate word bigram counts into class bigram counts."""
    membership = np.eye(classes)[assignments]
    return membership.T @ bigrams @ membership


def marginal_gains(pair_counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood gain from one additional bigram, for each pair of classes.

    For a word that is rare relative to the class counts, the gain from assigning it to a class is
    the sum of these values over its bigrams.
    """
    smoothed = pair_counts + 0.5
    return np.log(smoothed / smoothed.sum(axis=1, keepdims=True) / smoothed.sum(axis=0))


def _update_bigram_counts(
    pair_counts: np.ndarray,
    class_id: int,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> None:
    pair_counts[:, class_id] += left_counts
    pair_counts[class_id] += right_counts
    pair_counts[class_id, class_id] += self_count


def _likelihood_gains(
    pair_counts: np.ndarray,
    left_counts: np.ndarray,
    right_counts: np.ndarray,
    self_count: float,
) -> np.ndarray:
    """Return the log-likelihood change from adding a word with these context counts to each class."""

    def xlogx_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        updated = counts + increment
        return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
            np.maximum(counts, 1)
        )

    pair_gains = xlogx_delta(pair_counts, right_counts) + xlogx_delta(
        pair_counts.T, left_counts
    )
    return (
        pair_gains.sum(axis=1)
        - pair_gains.diagonal()
        + xlogx_delta(pair_counts.diagonal(), left_counts + right_counts + self_count)
        - xlogx_delta(
            pair_counts.sum(axis=1) + left_counts, right_counts.sum() + self_count
        )
        - xlogx_delta(
            pair_counts.sum(axis=0) + right_counts, left_counts.sum() + self_count
        )
    )
