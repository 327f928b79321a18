"""A bag-of-subwords toxicity classifier.

Based on Joulin et al., "Bag of tricks for efficient text classification" (2017). Each text is
represented by the hashed character n-grams of its words. Their embeddings are averaged and fed to
a linear softmax, and both layers are trained jointly. A misspelt word shares most of its n-grams
with the correct spelling, so it scores similarly even if it never appeared in training.

Training uses a bounded sample of the labelled rows, which the executors convert to a sparse matrix.
Scoring reads every row and requires no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count_if, lit, octet_length, xxhash64

from pitchlake.llm import arrays
from pitchlake.llm.frames import (
    map_batches,
    settle,
    share,
    make_text_udf,
    valid_utf8_text,
)
from pitchlake.operators.keyed import sum_by_key, lookup_join
from pitchlake.workspace import release_staged

_NGRAM_SIZES = range(3, 9)
_BUCKET_BITS = 22
_NUM_BUCKETS = 1 << _BUCKET_BITS
_TRAINING_TASKS = 6
# Chunk sizes that keep intermediate arrays small enough to fit in the CPU cache.
_WORDS_AT_ONCE, _EXAMPLES_AT_ONCE = 4096, 256


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Labelled rows are sampled in hash order, up to ``max_rows`` rows and ``max_bytes`` of
    untruncated text. A subword's embedding stays at zero unless the G statistic of its presence
    against the label exceeds ``min_evidence``. Without this feature selection, the many rare
    subwords would let the model overfit the sample.
    """

    max_rows: int = 20_000
    max_bytes: int = 48 << 20
    min_evidence: float = 6.0
    dimensions: int = 16
    steps: int = 200
    learning_rate: float = 0.3
    decay: float = 1e-3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """Softmax parameters and embeddings for the hash buckets in ``subwords`` (others are zero)."""

    subwords: np.ndarray
    embeddings: np.ndarray
    weights: np.ndarray
    biases: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's toxicity probability. Texts with no words use only the biases."""
        words = arrays.split_words(texts)
        sums, counts = np.zeros((2, len(words.distinct)))
        for start in range(0, len(words.distinct), _WORDS_AT_ONCE):
            chunk = slice(start, start + _WORDS_AT_ONCE)
            ngrams, offsets = _hash_subwords(words.distinct[chunk])
            sums[chunk] = arrays.row_sums(self._leanings[ngrams], offsets)
            counts[chunk] = np.diff(offsets)
        total, count = (
            arrays.row_sums(values[words.codes], words.offsets)
            for values in (sums, counts)
        )
        return _sigmoid(total / np.maximum(count, 1) + self.biases[1] - self.biases[0])

    @cached_property
    def _leanings(self) -> np.ndarray:
        """Per-bucket logits, precomputed because averaging commutes with the linear layer."""
        bucket_logits = np.zeros(_NUM_BUCKETS, np.float32)
        bucket_logits[self.subwords] = self.embeddings @ (
            self.weights[:, 1] - self.weights[:, 0]
        )
        return bucket_logits


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    **columns: str,
) -> ToxicityModel:
    """Fit the classifier on `training_sample`. If the sample is empty, every text scores 0.5."""
    sample = settle(training_sample(docs, labels, training, **columns))
    texts = sample.repartition(_TRAINING_TASKS).sortWithinPartitions("draw")
    subwords, g_statistics = _select_features(texts, training.min_evidence)
    schema = "label int, columns array<int>, shares array<float>"
    matrix = map_batches(texts, partial(_term_frequencies, subwords), schema).toArrow()
    release_staged(sample)
    return ToxicityModel(subwords, *_fit(matrix, g_statistics, training))


def training_sample(
    docs: DataFrame,
    labels: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    label: str = "toxic",
) -> DataFrame:
    """Return ``(draw, label, text)`` for a bounded sample of the documents labelled 0 or 1.

    Null ids and other labels are ignored. Texts are deduplicated; conflicting labels resolve to 1.
    """
    text_col = valid_utf8_text(text)
    sample_hash = xxhash64(lit(training.seed), text_col)
    texts = docs.select(
        col(doc_id).alias("id"), sample_hash.alias("draw"), text_col.alias("text")
    )
    valid_labels = (
        labels.select(col(doc_id).alias("id"), col(label).cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sizes = texts.select("id", "draw", octet_length("text").alias("size"))
    sampled = (
        lookup_join(
            sizes.filter(col("size") <= training.max_bytes),
            valid_labels,
            ["id"],
            "inner",
        )
        .groupBy("draw")
        .agg(F.max("size").alias("size"), F.max("label").alias("label"))
        .orderBy("draw")
        .limit(training.max_rows)
        .toArrow()
    )
    sampled = sampled.filter(
        np.cumsum(sampled["size"].to_numpy()) <= training.max_bytes
    )
    sampled_labels = docs.sparkSession.createDataFrame(
        sampled.select(["draw", "label"])
    )
    return (
        texts.join(broadcast(sampled_labels), "draw")
        .select("draw", "label", "text")
        .distinct()
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, text: str = "text", *, threshold: float = 0.7
) -> DataFrame:
    """Add ``score`` (0 to 1) and ``predicted`` (1 if the score is at least ``threshold``, else 0).

    Scores depend only on the text. Null and empty texts score like texts with no selected features.
    """
    broadcast_model = share(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(broadcast_model.value.probabilities(texts)), "double"
    )
    scored = docs.withColumn("score", score_udf(valid_utf8_text(text)))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _fit(
    matrix: pa.Table, g_statistics: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, ...]:
    """Jointly train the embeddings and the softmax weights and biases with full-batch Adam."""
    chunks = [
        (labels.to_numpy(), *arrays.list_view(columns), term_freqs.flatten().to_numpy())
        for labels, columns, term_freqs in (
            b.columns for b in matrix.to_batches(_EXAMPLES_AT_ONCE)
        )
    ]
    embeddings = np.zeros((len(g_statistics), training.dimensions))
    weights = np.random.default_rng(training.seed).normal(size=(training.dimensions, 2))
    biases = np.zeros(2)
    # Apply stronger L2 regularisation to subwords with a lower G statistic.
    decay = training.decay * (training.min_evidence / g_statistics[:, None]) ** 2
    class_signs = np.array([-1.0, 1.0])
    optimiser = _AdamOptimiser(embeddings, weights, biases)
    for step in range(training.steps):
        weight_diff = weights @ class_signs
        logits = np.float32(embeddings @ weight_diff)
        logit_grad = np.zeros(len(g_statistics))
        bias_grad = 0.0
        for labels, columns, offsets, term_freqs in chunks:
            margins = arrays.row_sums(term_freqs * logits.take(columns), offsets)
            errors = _sigmoid(margins + biases @ class_signs) - labels
            logit_grad += np.bincount(
                columns,
                term_freqs * np.repeat(errors, np.diff(offsets)),
                len(logit_grad),
            )
            bias_grad += errors.sum()
        optimiser.step(
            training.learning_rate * (1 - step / training.steps),
            np.outer(logit_grad, weight_diff) + decay * embeddings,
            np.outer(logit_grad @ embeddings, class_signs) + training.decay * weights,
            bias_grad * class_signs,
        )
    return embeddings, weights, biases


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    """Compute the sigmoid, equivalent to a softmax over two logits that differ by ``margin``."""
    return 0.5 + 0.5 * np.tanh(margin / 2)


def _hash_subwords(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash buckets of each ``<word>``'s n-grams and the per-word offsets into them."""
    normalised = pc.utf8_trim(pc.utf8_lower(words), string.punctuation)
    delimited = "".join(f"<{word}>" for word in arrays.python_list(normalised))
    code_points = np.frombuffer(
        (delimited + " " * _NGRAM_SIZES.stop).encode("utf-32-le"), np.uint32
    )
    lengths = pc.utf8_length(normalised).to_numpy() + 2
    remaining_chars = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(delimited))
    hashes = np.ones(len(delimited), np.uint64)
    buckets = np.empty((len(delimited), len(_NGRAM_SIZES)), np.int32)
    for size in range(1, _NGRAM_SIZES.stop):
        hashes += code_points[size - 1 : size - 1 + len(delimited)]
        hashes *= 0x9E3779B97F4A7C15
        if size in _NGRAM_SIZES:
            buckets[:, size - _NGRAM_SIZES.start] = hashes >> 64 - _BUCKET_BITS
    counts = sum(np.maximum(lengths - size + 1, 0) for size in _NGRAM_SIZES)
    return buckets[remaining_chars[:, None] >= _NGRAM_SIZES], arrays.lengths_to_offsets(
        counts
    )


def _iter_subword_bags(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in arrays.iter_slices(
        arrays.byte_view(texts)[1], arrays.SLICE_BYTES // 4
    ):
        words = arrays.split_words(texts[chunk])
        ngrams, offsets = _hash_subwords(words.distinct)
        for codes in np.split(words.codes, words.offsets[1:-1]):
            yield ngrams[
                arrays.concat_ranges(
                    offsets[codes], offsets[codes + 1] - offsets[codes]
                )
            ]


def _select_features(
    sample: DataFrame, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Select subwords by a G-test against the label, and return them with their G statistics."""
    n_clean, n_toxic = sample.agg(
        *(count_if(col("label") == label) for label in (0, 1))
    ).first()

    def entropy_sql(count_a: object, count_b: object) -> str:
        terms = (
            f"({n}) * ln(greatest({n}, 1))"
            for n in (f"{count_a} + {count_b}", count_a, count_b)
        )
        return f"({' - '.join(terms)})"

    count_pairs = (
        (n_clean, n_toxic),
        ("clean", "toxic"),
        (f"{n_clean} - clean", f"{n_toxic} - toxic"),
    )
    selected = (
        sum_by_key(
            ["subword"],
            map_batches(
                sample, _document_frequencies, "subword int, clean int, toxic int"
            ),
        )
        .selectExpr(
            "subword",
            f"2 * ({' - '.join(entropy_sql(*pair) for pair in count_pairs)}) AS evidence",
        )
        .filter(col("evidence") > threshold)
        .toArrow()
        .sort_by("subword")
    )
    return selected["subword"].to_numpy(), selected["evidence"].to_numpy()


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    doc_freqs = np.zeros((2, _NUM_BUCKETS), np.int32)
    for batch in batches:
        for label, bag in zip(
            batch["label"].to_numpy(), _iter_subword_bags(batch["text"])
        ):
            doc_freqs[label][bag] += 1
    seen = np.flatnonzero(doc_freqs.any(axis=0))
    yield {"subword": seen, "clean": doc_freqs[0, seen], "toxic": doc_freqs[1, seen]}


def _term_frequencies(
    subwords: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Yield sparse frequencies of ``subwords`` per text, normalised by its total n-gram count."""
    is_selected = np.zeros(_NUM_BUCKETS, bool)
    is_selected[subwords] = True
    for batch in batches:
        columns, term_freqs = [], []
        for bag in _iter_subword_bags(batch["text"]):
            buckets, counts = np.unique(bag[is_selected[bag]], return_counts=True)
            columns.append(np.int32(subwords.searchsorted(buckets)))
            term_freqs.append(np.float32(counts / len(bag)))
        yield {"label": batch["label"], "columns": columns, "shares": term_freqs}


class _AdamOptimiser:
    """Adam optimiser that updates its parameter arrays in place."""

    def __init__(self, *parameters: np.ndarray):
        self._state = [
            (param, np.zeros_like(param), np.zeros_like(param)) for param in parameters
        ]
        self._steps = 0

    def step(self, learning_rate: float, *gradients: np.ndarray) -> None:
        self._steps += 1
        for (param, first_moment, second_moment), gradient in zip(
            self._state, gradients
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.05 * (gradient**2 - second_moment)
            scale = np.sqrt(second_moment / (1 - 0.95**self._steps)) + 1e-12
            param -= learning_rate * first_moment / (1 - 0.9**self._steps) / scale
