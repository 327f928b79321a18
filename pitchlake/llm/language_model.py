"""Score texts with a Brown class-based bigram model trained on the corpus itself.

    P(word | previous word) = P(class | previous class) * P(word | class)

The lexicon is stored as a table, so word counts stay exact regardless of vocabulary size.

1. Cluster the most frequent (*core*) words with `cluster_words`, using their bigram counts over all
   training texts. All other words are treated as a single class during this step.
2. On the executors, apply one exchange step to each non-core word, assigning it to the class with
   the highest gain given its context. Words seen once stay in the rare class, which models the
   contexts of unknown words.
3. Encode texts as class sequences. A bounded number of the most frequent lexicon entries is
   broadcast, so frequent words are never shuffled; the rest are looked up with a join.
4. Count class transitions in those sequences and score each text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    inline,
    lit,
    log10,
    monotonically_increasing_id,
    octet_length,
)

from pitchlake.llm import arrays
from pitchlake.llm.exchange import class_bigrams, cluster_words, marginal_gains
from pitchlake.llm.frames import (
    map_batches,
    map_texts,
    pack_columns,
    settle,
    make_text_udf,
    text_or_empty,
)
from pitchlake.operators.keyed import lookup_join
from pitchlake.session import get_shuffle_partitions
from pitchlake.workspace import release_staged

# Two classes are reserved: the text boundary (both start and end), and rare or unknown words.
_END, _RARE, _RESERVED = 0, 1, 2
_PSEUDO_COUNT = 0.5
_LEXICON_SCHEMA = "word string, count bigint, class int"
_ENCODED_SCHEMA = (
    "struct<classes: binary, known: bigint, log_counts: double,"
    " missing: array<struct<position: int, word: string>>>"
)
# Longer words go through the join, which bounds the byte size of the core and broadcast vocabularies.
_SHORT_WORD_FILTER = "octet_length(word) <= 64"


@dataclass(frozen=True)
class ClusteringConfig:
    """Model size settings. ``broadcast_words`` only affects performance."""

    classes: int = 64
    core_words: int = 2048
    sweeps: int = 6
    broadcast_words: int = 1 << 19

    def __post_init__(self) -> None:
        if not _RESERVED < self.classes <= 256:
            raise ValueError("The number of classes must be from 3 to 256.")


def score_texts(
    docs: DataFrame,
    training: Column,
    text: str = "text",
    clustering: ClusteringConfig = ClusteringConfig(),
) -> DataFrame:
    """Train on the rows where ``training`` is true, then replace every row's text with its scores.

    Texts are split on ASCII whitespace, A to Z are lower-cased, and an end token is appended. A null
    or empty text has only the end token, and duplicate rows are counted separately. Frequency ties
    are broken lexicographically, and gain ties by class id. The output columns are:

    - ``n_tokens``, ``n_known`` (tokens seen in training) and ``train_tokens``;
    - ``base_score``: the log10 probability under a unigram model with add-0.5 smoothing;
    - ``score``: the log10 probability under the class model, and its per-token ``perplexity``.

    All unknown words are treated as a single word with a pseudo-count of 0.5. If there are no
    training rows, every word is unknown.
    """
    input_df = docs.select(
        pack_columns(docs, without=text).alias("row"),
        coalesce(training, lit(False)).alias("training"),
        text_or_empty(text).alias("text"),
    )
    lexicon_df = build_lexicon(input_df.filter("training").select("text"), clustering)
    encoded_df = _encode_word_classes(input_df, lexicon_df, clustering.broadcast_words)
    pairs = _count_bigrams(
        encoded_df.filter("training").select("classes"),
        arrays.byte_view,
        clustering.classes,
    )
    class_sizes = np.zeros(clustering.classes)
    for class_id, count in lexicon_df.groupBy("class").count().collect():
        class_sizes[class_id] = count
    release_staged(lexicon_df)
    return _compute_scores(encoded_df, pairs, class_sizes).drop(text)


def build_lexicon(
    texts: DataFrame, clustering: ClusteringConfig = ClusteringConfig()
) -> DataFrame:
    """Build and stage the ``(word, count, class)`` lexicon from a DataFrame with only a ``text`` column."""
    core = (
        map_texts(texts, _word_counts, "word string, count bigint")
        .filter(_SHORT_WORD_FILTER)
        .groupBy("word")
        .agg(F.sum("count").alias("count"))
        .filter("count > 1")
        .orderBy(desc("count"), "word")
        .limit(clustering.core_words)
        .toArrow()
    )
    core_words = core["word"].combine_chunks()
    bigrams = _count_bigrams(
        texts, partial(_encode_core_words, core_words), _RESERVED + len(core_words)
    )
    assigned = cluster_words(bigrams, clustering.classes, _RESERVED, clustering.sweeps)
    pairs = class_bigrams(bigrams, assigned, clustering.classes)

    spark = texts.sparkSession
    contexts_df = map_texts(
        texts,
        partial(_rare_word_contexts, core_words, assigned),
        "word string, around binary",
    )
    partitioned_df = contexts_df.repartition(
        get_shuffle_partitions(spark), "word"
    ).sortWithinPartitions("word")
    non_core_df = map_batches(
        partitioned_df, partial(_assign_best_classes, pairs), _LEXICON_SCHEMA
    )
    core = core.append_column("class", pa.array(assigned[_RESERVED:], pa.int32()))
    return settle(non_core_df.union(spark.createDataFrame(core, _LEXICON_SCHEMA)))


def _word_counts(texts: pa.Array) -> dict:
    words = arrays.split_words(texts)
    return {
        "word": words.distinct,
        "count": np.bincount(words.codes, None, len(words.distinct)),
    }


def _word_indices(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return each word's index in ``vocabulary``, or -1 if it is absent."""
    return pc.index_in(words, vocabulary).fill_null(-1).to_numpy()


def _encode_core_words(
    core: pa.Array, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each word as its index in ``core`` plus `_RESERVED`, or as `_RARE` if it is absent."""
    words = arrays.split_words(texts)
    return (_word_indices(words.distinct, core) + _RESERVED)[words.codes], words.offsets


def _add_boundary_symbols(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return all texts as one sequence, with the end symbol before, between and after them."""
    return np.insert(symbols, offsets, _END)


def _bigram_indices(
    symbols: np.ndarray, offsets: np.ndarray, n_symbols: int
) -> np.ndarray:
    sequence = _add_boundary_symbols(symbols, offsets).astype(np.int64)
    return sequence[:-1] * n_symbols + sequence[1:]


def _count_bigrams(texts: DataFrame, encode: Callable, n_symbols: int) -> np.ndarray:
    """Return the ``n_symbols`` by ``n_symbols`` matrix of bigram counts over all texts."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        counts = np.zeros(n_symbols * n_symbols, np.int64)
        for (column,) in (batch.columns for batch in batches):
            for row_slice in arrays.iter_slices(arrays.byte_view(column)[1]):
                np.add.at(
                    counts, _bigram_indices(*encode(column[row_slice]), n_symbols), 1
                )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    counts_df = (
        map_batches(texts, count_partition, "cell int, count bigint")
        .groupBy("cell")
        .sum("count")
    )
    flat_indices, counts = counts_df.toArrow().columns
    matrix = np.zeros(n_symbols * n_symbols)
    matrix[flat_indices.to_numpy()] = counts.to_numpy()
    return matrix.reshape(n_symbols, n_symbols)


def _rare_word_contexts(core: pa.Array, assigned: np.ndarray, texts: pa.Array) -> dict:
    """For each non-core word, collect the classes before and after every occurrence, one byte each."""
    words = arrays.split_words(texts)
    classes = assigned.astype(np.uint8)[
        _word_indices(words.distinct, core) + _RESERVED
    ][words.codes]
    sequence = _add_boundary_symbols(classes, words.offsets)
    positions = np.flatnonzero(sequence == _RARE)
    codes = words.codes[classes == _RARE]
    contexts = np.stack((sequence[positions - 1], sequence[positions + 1]), axis=1)[
        np.argsort(codes)
    ]
    counts = np.bincount(codes, minlength=len(words.distinct))
    return {
        "word": words.distinct.filter(counts > 0),
        "around": arrays.binary_array(
            contexts.ravel(), arrays.lengths_to_offsets(2 * counts[counts > 0])
        ),
    }


def _assign_best_classes(
    pairs: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    """Aggregate each word's context counts and assign its best class. Input must be sorted by word."""
    n_classes = len(pairs)
    gains = marginal_gains(pairs)
    context_gains = np.concatenate((gains, gains.T))
    is_excluded = (np.arange(n_classes) == _END) | (pairs.sum(axis=0) == 0)

    def assign_classes(words: pa.Array, context_counts: np.ndarray) -> dict:
        counts = context_counts.sum(axis=1) // 2
        best_classes = (
            np.where(is_excluded, -np.inf, context_counts @ context_gains)
            .round(9)
            .argmax(axis=1)
        )
        return {
            "word": words,
            "count": counts,
            "class": np.where(counts > 1, best_classes, _RARE),
        }

    pending_word = pa.array([], pa.string())
    pending_counts = np.zeros((0, 2 * n_classes), np.int64)
    for batch in batches:
        words = pa.concat_arrays([pending_word, batch["word"]])
        groups = arrays.group_offsets(words)
        contexts, offsets = arrays.byte_view(batch["around"])
        base_indices = np.repeat(
            arrays.row_indices(groups)[len(pending_word) :] * 2 * n_classes,
            np.diff(offsets),
        )
        base_indices[1::2] += n_classes
        counts = np.bincount(
            base_indices + contexts, None, (len(groups) - 1) * 2 * n_classes
        )
        counts, words = counts.reshape(-1, 2 * n_classes), words.take(groups[:-1])
        counts[: len(pending_word)] += pending_counts
        yield assign_classes(words[:-1], counts[:-1])
        pending_word = words[-1:]
        pending_counts = counts[-1:]
    yield assign_classes(pending_word, pending_counts)


def _broadcast_top_words(lexicon_df: DataFrame, limit: int) -> Broadcast:
    """Broadcast at most ``limit`` of the most frequent short words."""
    short_words_df = lexicon_df.filter(_SHORT_WORD_FILTER)
    histogram = short_words_df.groupBy("count").agg(F.count("*").alias("words"))
    histogram = histogram.orderBy(desc("count")).limit(limit).toArrow()
    top_counts = histogram["count"].filter(
        np.cumsum(histogram["words"].to_numpy()) <= limit
    )
    top_words = short_words_df.filter(
        col("count") >= pc.min(top_counts).as_py()
    ).toArrow()
    return lexicon_df.sparkSession.sparkContext.broadcast(top_words.combine_chunks())


def _encode_word_classes(
    df: DataFrame, lexicon_df: DataFrame, broadcast_words: int
) -> DataFrame:
    """Encode each text as its word ``classes``, ``known`` word count and summed ``log_counts``."""
    encode_udf = make_text_udf(
        partial(_encode_top_words, _broadcast_top_words(lexicon_df, broadcast_words)),
        _ENCODED_SCHEMA,
    )
    partially_encoded_df = settle(
        df.select(
            "row",
            "training",
            monotonically_increasing_id().alias("number"),
            encode_udf("text").alias("draft"),
        )
    )
    missing_df = partially_encoded_df.select("number", inline("draft.missing"))
    patches_df = (
        lookup_join(missing_df, lexicon_df, ["word"], "inner")
        .groupBy("number")
        .agg(
            expr("collect_list(position * 256L + class) AS patches"),
            F.sum(log10(col("count") / _PSEUDO_COUNT + 1)).alias("log_gain"),
        )
    )
    encoded_df = settle(
        partially_encoded_df.join(patches_df, "number", "left").select(
            "row",
            "training",
            make_text_udf(_fill_missing_classes, "binary")(
                "draft.classes", "patches"
            ).alias("classes"),
            expr("draft.known + zeroifnull(array_size(patches)) AS known"),
            expr("draft.log_counts + zeroifnull(log_gain) AS log_counts"),
        )
    )
    release_staged(partially_encoded_df)
    return encoded_df


def _encode_top_words(head: Broadcast, texts: pa.Array) -> pa.Array:
    """Encode using only the broadcast vocabulary. Other words count as unknown and are listed as missing."""
    words = arrays.split_words(texts)
    # Hashing the few distinct words and probing with the broadcast vocabulary is cheaper than the reverse.
    indices = _word_indices(head.value["word"], words.distinct)
    is_present = indices >= 0
    counts = np.zeros(len(words.distinct))
    classes = np.full(len(words.distinct), _RARE, np.uint8)
    counts[indices[is_present]] = head.value["count"].to_numpy()[is_present]
    classes[indices[is_present]] = head.value["class"].to_numpy()[is_present]
    missing_positions = np.flatnonzero((counts == 0)[words.codes])
    missing_offsets = np.searchsorted(missing_positions, words.offsets)
    missing_words = arrays.struct_array(
        position=np.int32(
            missing_positions - words.offsets[arrays.row_indices(missing_offsets)]
        ),
        word=words.distinct.take(words.codes[missing_positions]),
    )
    return arrays.struct_array(
        classes=arrays.binary_array(classes[words.codes], words.offsets),
        known=np.diff(words.offsets - missing_offsets),
        log_counts=arrays.row_sums(
            np.log10(counts + _PSEUDO_COUNT)[words.codes], words.offsets
        ),
        missing=arrays.list_array(missing_words, missing_offsets),
    )


def _fill_missing_classes(drafts: pa.Array, patches: pa.Array) -> pa.Array:
    classes, offsets = arrays.byte_view(drafts)
    values, patch_offsets = arrays.list_view(patches)
    classes = classes.copy()
    classes[offsets[arrays.row_indices(patch_offsets)] + values // 256] = values % 256
    return arrays.binary_array(classes, offsets)


def _compute_scores(
    encoded_df: DataFrame, pairs: np.ndarray, class_sizes: np.ndarray
) -> DataFrame:
    token_counts = pairs.sum(axis=0)
    n_end_tokens = token_counts[_END]
    total_tokens = int(token_counts.sum())
    unigram_mass = total_tokens + _PSEUDO_COUNT * (
        class_sizes.sum() + (n_end_tokens > 0) + 1
    )
    # The end token and the unknown word each add one word type to their reserved class.
    class_mass = token_counts + _PSEUDO_COUNT * (
        class_sizes + (np.arange(len(class_sizes)) < _RESERVED)
    )
    prior = len(class_sizes) * class_mass / class_mass.sum()
    transitions = (pairs + prior) / (pairs + prior).sum(axis=1, keepdims=True)
    log_weights = np.log10(
        np.divide(
            transitions, class_mass, out=np.ones_like(pairs), where=class_mass > 0
        )
    ).ravel()

    def score_transitions(class_sequences: pa.Array) -> pa.Array:
        classes, offsets = arrays.byte_view(class_sequences)
        flat_indices = _bigram_indices(classes, offsets, len(class_sizes))
        return pa.array(
            arrays.row_sums(
                log_weights[flat_indices], offsets + np.arange(len(offsets))
            )
        )

    n_tokens = octet_length("classes").cast("bigint") + 1
    log_counts = col("log_counts") + float(np.log10(n_end_tokens + _PSEUDO_COUNT))
    score = log_counts + col("walk")
    score_columns = {
        "n_tokens": n_tokens,
        "n_known": col("known") + int(n_end_tokens > 0),
        "train_tokens": lit(total_tokens).cast("bigint"),
        "base_score": log_counts - n_tokens * float(np.log10(unigram_mass)),
        "score": score,
        "perplexity": F.pow(10, -score / n_tokens),
    }
    row = col("row")
    for name, value in score_columns.items():
        row = row.withField(name, value)
    scored_df = encoded_df.withColumn(
        "walk", make_text_udf(score_transitions, "double")("classes")
    )
    return scored_df.select(row.alias("row")).select("row.*")
