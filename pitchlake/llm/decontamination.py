"""Detect benchmark contamination in documents, using only DataFrame functions.

Passages are compared with benchmark items on exact word shingles. Shingles that occur in many items
are down-weighted, so a shared template contributes little to the score. The result is identical to
a brute-force comparison of all passages with all items.

1. Prefilter: join every document shingle against the item shingles. A whole document's similarity
   to an item is an upper bound for its passages, so only documents where that bound reaches the
   threshold are kept.
2. Generate candidates: slide roughly item-sized windows over those documents one word at a time and
   compute a SimHash for each. Item lengths are rounded down to a few window sizes, and each item is
   indexed by all of its own windows of that size. A Hamming index (see `simhash`) pairs all windows
   whose fingerprints are within its radius, and the passages at those positions are scored.
3. Check the remainder: a passage that reaches the upper bound is optimal, which resolves verbatim
   and most lightly edited items. However, edits can move a fingerprint beyond any useful radius, so
   wherever a better or earlier passage is still possible, one is scored from each shared shingle.

Documents have as many shingles as words, and even more windows, so neither is ever shuffled.
Instead, the indexes are broadcast in chunks of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from pitchlake.llm.frames import (
    join_results,
    digest,
    unique_column_name,
    settle,
    materialize_and_count,
    text_or_empty,
)
from pitchlake.llm.simhash import HammingIndex, with_fingerprint
from pitchlake.operators.keyed import get_latest_records, lookup_join
from pitchlake.workspace import release_staged

# Maps minimum item length to window size, both in words.
_WINDOWS = {1: 1, 4: 3, 6: 5, 9: 7, 14: 11, 20: 15, 31: 23, 41: 31, 59: 47, 79: 63}
_SHORT_WORD_BYTES = 3


@dataclass(frozen=True)
class MatchConfig:
    """Settings for matching passages against benchmark items.

    A passage matches an item if their shared shingles make up at least ``threshold`` of the item's
    weight. A passage is any run of words up to the item's length plus, on each side, ``slack``
    times that length, rounded up. This padding leaves room for words inserted into an item.

    Shingles and the Hamming index are broadcast in chunks of ``broadcast_keys`` rows, with five
    numbers per row, and the documents are scanned once per chunk. By default a chunk holds 30,000
    items of 40 words or more. The chunk size and ``index`` affect only speed and memory use.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    index: HammingIndex = HammingIndex()
    broadcast_keys: int = 2_000_000
    slack: float = 0.25

    def __post_init__(self) -> None:
        if self.slack < 0:
            raise ValueError("The slack cannot be negative.")
        if self.broadcast_keys < self.index.blocks:
            raise ValueError(
                "A part of the index must hold at least one key per block."
            )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Add ``leaks``: a sorted array of ``(item_id, similarity, first_word)``, empty if clean.

    ``benchmark`` has the columns ``item_id`` and ``text``. Words are lowercased runs of letters,
    marks and digits, indexed from 0. Each item is reported once per document, at its most similar
    passage, with ties broken by earliest position. Different items with identical words are all
    reported; duplicate rows of one item are reported once. Null texts and items without words never
    match, and an item shorter than a shingle must occur in full.
    """
    key = digest(text_or_empty(text_col))
    leaks = _compute_leaks(docs, benchmark, config, text_col)
    empty_leaks = array().cast(leaks.schema["leaks"].dataType)
    return join_results(
        docs, key, leaks, lambda result: {"leaks": coalesce(result.leaks, empty_leaks)}
    )


def drop_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which `find_leaks` finds a match, leaving the others unchanged."""
    clean_col = unique_column_name(docs, "_clean")
    leaks = _compute_leaks(docs, benchmark, config, text_col)
    flagged = join_results(
        docs,
        digest(text_or_empty(text_col)),
        leaks,
        lambda result: {clean_col: result.isNull()},
    )
    return flagged.filter(clean_col).drop(clean_col)


def _compute_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, text_col: str
) -> DataFrame:
    """Return the ``key`` and ``leaks`` of each distinct text with at least one match."""
    texts = docs.select(
        digest(text_or_empty(text_col)).alias("key"),
        text_or_empty(text_col).alias("text"),
    )
    eligible_sizes = [
        when(col("length") >= min_length, size) for min_length, size in _WINDOWS.items()
    ]
    items = settle(
        benchmark.select("item_id", _words().alias("words"))
        .groupBy("words")
        .agg(collect_set(struct("item_id")).alias("ids"))
        .filter("size(words) > 0")
        .withColumns({"item": monotonically_increasing_id(), "length": F.size("words")})
        .withColumn("size", greatest(*eligible_sizes))
        .withColumn("width", least("length", lit(config.shingle_words)))
    )
    sizes, widths = items.agg(collect_set("size"), collect_set("width")).first()
    weights, shingle_count = materialize_and_count(_shingle_weights(items))
    pairs, candidate_texts = _prefilter_pairs(
        texts, weights, shingle_count, widths or [1], config
    )
    passage_dfs = _find_candidate_passages(candidate_texts, items, sizes or [1], config)
    simhash_matches = settle(
        _select_best_matches(
            _score_passages(reduce(DataFrame.union, passage_dfs), weights, config)
        )
    )
    fallback_passages = settle(
        _extract_passages(
            _unresolved_starts(pairs, simhash_matches, candidate_texts, items), config
        )
    )
    best_matches = _select_best_matches(
        simhash_matches.unionByName(_score_passages(fallback_passages, weights, config))
    )
    leaks = settle(
        lookup_join(best_matches, items.select("item", "ids"), ["item"])
        .select("key", "similarity", "first_word", inline("ids"))
        .groupBy("key")
        .agg(
            expr(
                "sort_array(collect_list(struct(item_id, similarity, first_word))) AS leaks"
            )
        )
    )
    release_staged(
        items,
        weights,
        pairs,
        candidate_texts,
        *passage_dfs,
        simhash_matches,
        fallback_passages,
    )
    return leaks


def _words() -> Column:
    return regexp_extract_all(
        lower(text_or_empty("text")), lit(r"[\p{L}\p{M}\p{N}]+"), 0
    )


def _explode_shingles(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per ``shingle`` of ``width`` words, at position ``place``."""
    positions_expr = (
        "if(size(words) < width, array(), sequence(0, size(words) - width))"
    )
    return (
        df.selectExpr("*", f"explode({positions_expr}) AS place")
        .withColumn("shingle", expr("concat_ws(' ', slice(words, place + 1, width))"))
        .drop("words", "width")
    )


def _shingle_weights(items: DataFrame) -> DataFrame:
    """Return each item's distinct shingles with first ``offset``, ``weight`` and item ``total``."""
    item_shingles = (
        _explode_shingles(items.select("item", "words", "width"))
        .groupBy("item", "shingle")
        .agg(F.min("place").alias("offset"))
    )
    # Use integer weights so that sums don't depend on row order.
    rarity_weights = item_shingles.groupBy("shingle").agg(
        expr("bigint(1e6 / (1 + ln(count(*)))) AS weight")
    )
    weights = lookup_join(item_shingles, rarity_weights, ["shingle"], "inner")
    totals = weights.groupBy("item").agg(F.sum("weight").alias("total"))
    row_id = monotonically_increasing_id()
    return lookup_join(weights, totals, ["item"], "inner").withColumn("number", row_id)


def _matched_weight_fraction() -> Column:
    """Aggregate `_shingle_weights` rows into a fraction of the item's weight, ignoring duplicates."""
    matched_weight_expr = "aggregate(collect_set(struct(offset, weight)), 0L, (held, one) -> held + one.weight)"
    return expr(f"{matched_weight_expr} / max(total)")


def _prefilter_pairs(
    texts: DataFrame,
    weights: DataFrame,
    shingle_count: int,
    widths: list[int],
    config: MatchConfig,
) -> tuple[DataFrame, DataFrame]:
    """Return the candidate ``(key, item)`` pairs and their texts' ``words``, both staged.

    Each pair has the whole text's similarity in ``bound`` and the positions of shared shingles in
    ``places``. Shingles are joined by hash, which is safe because a collision can only raise a bound.
    """
    shingle_hash = xxhash64("shingle").alias("hash")
    width = explode(array(*map(lit, widths)))
    shingles = _explode_shingles(
        texts.select("key", _words().alias("words")).withColumn("width", width)
    )
    probes = shingles.select("key", "place", shingle_hash)
    chunk_count = max(1, -(-shingle_count // config.broadcast_keys))
    hit_dfs = []
    for chunk_id in range(chunk_count):
        chunk = weights.filter(col("number") % chunk_count == chunk_id)
        lookup = chunk.select(shingle_hash, "item", "offset", "weight", "total")
        hit_dfs.append(settle(probes.join(broadcast(lookup), "hash").drop("hash")))
    pairs, pair_count = materialize_and_count(
        reduce(DataFrame.union, hit_dfs)
        .groupBy("key", "item")
        .agg(
            _matched_weight_fraction().alias("bound"),
            collect_set("place").alias("places"),
        )
        .filter(col("bound") >= config.threshold)
    )
    release_staged(*hit_dfs)
    keys = pairs.select("key")
    if pair_count <= config.broadcast_keys:
        keys = broadcast(keys)
    candidate_texts = texts.join(keys, "key", "left_semi").distinct()
    return pairs, settle(candidate_texts.select("key", _words().alias("words")))


def _with_features(df: DataFrame) -> DataFrame:
    """Add two arrays of per-word hashes, ``alone`` and ``in_context``.

    Short words are so frequent that they would make unrelated windows look similar, so they are
    hashed together with the next word, except in single-word windows.
    """
    next_word_expr = (
        f"if(octet_length(word) <= {_SHORT_WORD_BYTES}, get(words, place + 1), NULL)"
    )
    return df.selectExpr(
        "*",
        "transform(words, word -> xxhash64(word)) AS alone",
        f"transform(words, (word, place) -> xxhash64(word, {next_word_expr})) AS in_context",
    )


def _item_windows(items: DataFrame, sizes: list[int]) -> DataFrame:
    """Return every window of every item, with its fingerprint and a ``number`` used for chunking."""
    # An item's last word has no known context, so multi-word windows exclude it.
    windows = _with_features(items).selectExpr(
        "item",
        "length",
        "size",
        "if(size = 1, alone, in_context) AS hashes",
        "explode(sequence(0, length - size - int(size > 1))) AS start",
    )
    return with_fingerprint(windows, max(sizes)).selectExpr(
        "item",
        "length",
        "size",
        "start AS offset",
        "fingerprint AS wanted",
        "monotonically_increasing_id() AS number",
    )


def _text_windows(texts: DataFrame, sizes: list[int]) -> DataFrame:
    """Return sliding windows of each size, with their ``fingerprint`` and the text's ``words``."""
    window_structs = ", ".join(
        f"({size} AS size, {'in_context' if size > 1 else 'alone'} AS hashes)"
        for size in sorted(sizes)
    )
    starts_expr = "if(size(hashes) < size, array(), sequence(0, size(hashes) - size))"
    windows = (
        _with_features(texts)
        .selectExpr("key", "words", f"inline(array({window_structs}))")
        .selectExpr(
            "key", "words", "hashes", "size", f"explode({starts_expr}) AS start"
        )
    )
    return with_fingerprint(windows, max(sizes))


def _find_candidate_passages(
    texts: DataFrame, items: DataFrame, sizes: list[int], config: MatchConfig
) -> list[DataFrame]:
    """Probe the index one chunk at a time and return each staged `_extract_passages` result.

    Fingerprint variants are cheapest to generate on the item side. If they would not fit in one
    chunk, they are generated on the text side instead, which costs less than additional scans.
    """
    index = config.index
    size = col("size")
    fingerprint = col("fingerprint")
    windows, window_count = materialize_and_count(_item_windows(items, sizes))
    expand_items = window_count * index.slots_each(varied=True) <= config.broadcast_keys
    chunk_count = max(
        1,
        -(
            -window_count
            * index.slots_each(varied=expand_items)
            // config.broadcast_keys
        ),
    )
    probes = index.with_slots(
        _text_windows(texts, sizes), fingerprint, size, varied=not expand_items
    )
    passage_dfs = []
    for chunk_id in range(chunk_count):
        chunk = windows.filter(col("number") % chunk_count == chunk_id)
        lookup = index.with_slots(chunk, col("wanted"), size, varied=expand_items)
        joined = probes.join(broadcast(lookup.drop("size", "number")), "slot")
        neighbours = joined.filter(index.within_radius(fingerprint, col("wanted")))
        passage_starts = neighbours.withColumn(
            "first", expr("start - offset") - _slack(config)
        )
        passage_dfs.append(settle(_extract_passages(passage_starts, config)))
    release_staged(windows)
    return passage_dfs


def _unresolved_starts(
    pairs: DataFrame,
    simhash_matches: DataFrame,
    candidate_texts: DataFrame,
    items: DataFrame,
) -> DataFrame:
    """Return each start (``first``) of a passage that could outscore or precede the SimHash match.

    Advancing a passage to its first shared shingle never lowers its score, so only the positions of
    shared shingles need checking.
    """
    unresolved_expr = "filter(places, place -> NOT (similarity <=> bound AND place >= anchor)) AS places"
    unresolved = lookup_join(pairs, simhash_matches, ["key", "item"]).selectExpr(
        "key", "item", unresolved_expr
    )
    with_length = lookup_join(
        unresolved.filter("size(places) > 0"), items.select("item", "length"), ["item"]
    )
    return lookup_join(with_length, candidate_texts, ["key"], "inner").withColumn(
        "first", explode("places")
    )


def _slack(config: MatchConfig) -> Column:
    return ceil(col("length") * config.slack).cast("int")


def _extract_passages(passage_starts: DataFrame, config: MatchConfig) -> DataFrame:
    """Extract the longest passage at each ``first`` and deduplicate, keeping the earliest ``start``."""
    start = col("start")
    end = col("first") + col("length") + 2 * _slack(config)
    return (
        passage_starts.select("key", "words", "item", "length", "first")
        .withColumn("start", greatest("first", lit(0)))
        .withColumn("words", F.slice("words", start + 1, end - start))
        .groupBy("key", "item", "length", "words")
        .agg(F.min("start").alias("start"))
        .withColumn("passage", digest(concat_ws(" ", "item", "words")))
    )


def _score_passages(
    passages: DataFrame, weights: DataFrame, config: MatchConfig
) -> DataFrame:
    """Score each distinct passage once and keep those whose ``similarity`` meets the threshold.

    ``anchor`` is the document position of the earliest item shingle that the passage contains.
    Subtracting that shingle's offset gives ``first_word``, the position where the item begins.
    """
    width = least("length", lit(config.shingle_words)).alias("width")
    distinct_passages = passages.select("passage", "item", "words", width).distinct()
    scores = (
        lookup_join(
            _explode_shingles(distinct_passages), weights, ["item", "shingle"], "inner"
        )
        .groupBy("passage")
        .agg(
            _matched_weight_fraction().alias("similarity"),
            F.min(struct("offset", "place")).alias("head"),
        )
        .filter(col("similarity") >= config.threshold)
    )
    return lookup_join(passages, scores, ["passage"], "inner").selectExpr(
        "key",
        "item",
        "similarity",
        "greatest(start + head.place - head.offset, 0) AS first_word",
        "start + head.place AS anchor",
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the most similar match per text and item, breaking ties by earliest position."""
    ranked = matches.withColumn(
        "rank", expr("struct(similarity, -first_word, -anchor)")
    )
    return get_latest_records(ranked, ["key", "item"], ["rank"]).drop("rank")
