"""Exact substring deduplication using distributed suffix sorting.

A *window* is a substring of ``window`` bytes at some position in a text. Its *anchor* (minimizer)
is the minimum hash of its substrings of a fixed shorter length, so equal windows have equal anchors
and long *runs* of consecutive windows share the same anchor. The job has three steps:

1. Count the anchors. A window whose anchor occurs once cannot repeat, which prunes most text.
2. Shuffle the bytes of each remaining run (a *segment*) by anchor. Identical segments are
   deduplicated and carry a count. Anchors that are still skewed are replaced with longer ones.
3. Sort the segments' suffixes (see `suffixes`) and compare adjacent ones byte for byte.

Hashes only determine a window's partition, never whether it is a duplicate.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from pitchlake.functions.binding import with_column_once
from pitchlake.llm import arrays
from pitchlake.llm.frames import (
    join_results,
    digest,
    map_batches,
    settle,
    materialize_and_count,
    make_text_udf,
    text_or_empty,
)
from pitchlake.llm.suffixes import flag_repeated_starts
from pitchlake.operators.keyed import lookup_join
from pitchlake.session import get_shuffle_partitions
from pitchlake.workspace import release_staged

_RUNS_SCHEMA = (
    "array<struct<anchor: bigint, first: int, windows: int, periodic: boolean>>"
)
_SPANS_SCHEMA = "array<struct<start: int, end: int>>"
_WINDOWS_PER_RUN = 1024
_CACHED_WINDOWS = 1 << 15


def find_repeats(
    docs: DataFrame, text: str = "text", *, window: int = 200, crowd: int = 1024
) -> DataFrame:
    """Add ``repeats``: the maximal ``[start, end)`` byte spans covered by repeated windows.

    A window repeats if the same UTF-8 bytes occur anywhere else: in another row, a duplicate row or
    the same text, including overlaps. Every occurrence is marked, so no tie-breaking is needed.
    Matches never cross text boundaries. Null texts and texts shorter than the window have no spans.

    ``crowd`` is the skew threshold: an anchor with more distinct segments than this is split. It
    only affects partition balance.
    """
    if window < 1:
        raise ValueError("The window must be at least one byte.")
    key = digest(text_or_empty(text))
    texts = docs.select(
        key.alias("key"), text_or_empty(text).cast("binary").alias("bytes")
    )
    candidates = _find_candidate_runs(texts, window)
    candidate_texts = lookup_join(texts, candidates, ["key"], "inner").withColumns(
        {"origin": struct("key", lit(0).alias("first")), "copies": lit(1)}
    )
    segments, staged = _split_skewed_anchors(
        _segments(candidate_texts, col("runs"), window), window, crowd
    )
    partitioned = segments.repartition(
        get_shuffle_partitions(docs.sparkSession), "anchor"
    )
    unique_runs = map_batches(
        partitioned.sortWithinPartitions("anchor"),
        partial(_find_unique_runs, window),
        "key binary, first int, windows int",
    )
    unique_runs_by_key = unique_runs.groupBy("key").agg(
        collect_list(struct("first", "windows")).alias("cleared")
    )
    joined = candidates.join(unique_runs_by_key, "key", "left")
    spans = settle(
        map_batches(
            joined, partial(_spans, window), f"key binary, spans {_SPANS_SCHEMA}"
        )
    )
    release_staged(candidates, *staged)
    empty_spans = array().cast(_SPANS_SCHEMA)
    return join_results(
        docs,
        key,
        spans,
        lambda result: {"repeats": coalesce(result.spans, empty_spans)},
    )


def remove_repeats(
    docs: DataFrame, text: str = "text", *, window: int = 200
) -> DataFrame:
    """Run `find_repeats` and remove the repeated spans from the text. Null texts stay null.

    A character partially covered by a span is removed entirely, so texts remain valid UTF-8.
    """
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, whole_characters=True), "binary"
    )
    remaining = remove_spans_udf(text_or_empty(text).cast("binary"), "repeats").cast(
        "string"
    )
    docs_with_repeats = find_repeats(docs, text, window=window)
    return with_column_once(docs_with_repeats, text, when(isnotnull(text), remaining))


def remaining_bytes(text: str = "text") -> Column:
    """Return the exact bytes of a text that fall outside its ``repeats`` spans."""
    remove_spans_udf = make_text_udf(
        partial(_remove_spans, whole_characters=False), "binary"
    )
    return remove_spans_udf(text_or_empty(text).cast("binary"), "repeats")


def _find_candidate_runs(texts: DataFrame, window: int) -> DataFrame:
    """Return, for each distinct text, the ``runs`` whose anchor occurs more than once in the corpus."""
    runs = settle(
        texts.select("key", inline(_anchor_runs_column(window, max(1, window // 3))))
    )
    repeated_anchors = (
        runs.groupBy("anchor")
        .agg(expr("count(*) > 1 OR any(periodic)").alias("shared"))
        .filter("shared")
    )
    candidates = settle(
        lookup_join(runs, repeated_anchors, ["anchor"], "left_semi")
        .groupBy("key")
        .agg(collect_set(struct("anchor", "first", "windows")).alias("runs"))
    )
    release_staged(runs)
    return candidates


def _anchor_runs_column(window: int, anchor_bytes: int) -> Column:
    return make_text_udf(partial(_anchor_runs, window, anchor_bytes), _RUNS_SCHEMA)(
        "bytes"
    )


def _segments(df: DataFrame, runs: Column, window: int) -> DataFrame:
    """Return the distinct segments covered by ``runs``. Origins only matter for single-copy segments.

    Runs that are not yet materialized must be passed as an expression. For a named column, Spark
    infers a filter and pushes it below any join, which recomputes the runs for every row.
    """
    return (
        df.select("bytes", "origin", "copies", inline(runs))
        .groupBy(
            "anchor", expr(f"substr(bytes, first + 1, windows + {window - 1}) AS bytes")
        )
        .agg(
            expr("min(struct(origin.key, origin.first + first AS first)) AS origin"),
            F.sum("copies").alias("copies"),
        )
    )


def _split_skewed_anchors(
    segments: DataFrame, window: int, crowd: int
) -> tuple[DataFrame, list[DataFrame]]:
    """Split the segments of skewed anchors using longer anchors, and finally whole windows.

    Skew occurs when a common line appears in many different contexts. Also returns the staged
    tables that the result depends on.
    """
    parts, staged = [], []
    for anchor_bytes in (window - window // 8, window):
        segments = settle(segments)
        segment_counts = segments.groupBy("anchor").count()
        skewed_anchors, num_skewed = materialize_and_count(
            segment_counts.filter(col("count") > crowd)
        )
        staged += [segments, skewed_anchors]
        if not num_skewed:
            break
        parts.append(lookup_join(segments, skewed_anchors, ["anchor"], "left_anti"))
        skewed_segments = lookup_join(segments, skewed_anchors, ["anchor"], "left_semi")
        segments = _segments(
            skewed_segments, _anchor_runs_column(window, anchor_bytes), window
        )
    return reduce(DataFrame.unionByName, parts, segments), staged


def _anchor_runs(window: int, anchor_bytes: int, texts: pa.Array) -> pa.Array:
    """Return each text's runs. A periodic run contains its anchor twice, so may repeat internally."""
    data, offsets = arrays.byte_view(texts)
    starts, anchors, periodic = _anchor_changes(data, window, anchor_bytes)
    first_window = offsets[:-1]
    last_window = offsets[1:] - window
    first_run = np.searchsorted(starts, first_window, "right") - 1
    counts = np.where(
        last_window >= first_window,
        np.searchsorted(starts, last_window, "right") - first_run,
        0,
    )
    run_idx = arrays.concat_ranges(first_run, counts)
    run_offsets = arrays.lengths_to_offsets(counts)
    text_idx = arrays.row_indices(run_offsets)
    first = np.maximum(starts[run_idx], first_window[text_idx])
    end = np.minimum(
        np.append(starts, len(data))[run_idx + 1], last_window[text_idx] + 1
    )

    chunk_counts = -((first - end) // _WINDOWS_PER_RUN)
    chunk_offsets = arrays.lengths_to_offsets(chunk_counts)
    parent_run = arrays.row_indices(chunk_offsets)
    first = first[parent_run] + _WINDOWS_PER_RUN * arrays.concat_ranges(
        np.zeros_like(chunk_counts), chunk_counts
    )
    fields = arrays.struct_array(
        anchor=anchors[run_idx[parent_run]].view(np.int64),
        first=np.int32(first - first_window[text_idx[parent_run]]),
        windows=np.int32(np.minimum(end[parent_run] - first, _WINDOWS_PER_RUN)),
        periodic=periodic[run_idx[parent_run]],
    )
    return arrays.list_array(fields, chunk_offsets[run_offsets])


def _anchor_changes(
    data: np.ndarray, window: int, anchor_bytes: int
) -> tuple[np.ndarray, ...]:
    """Return each run's start, anchor and periodic flag, scanning ``data`` in cache-sized chunks."""
    starts = [np.int64([])]
    anchors = [np.uint64([])]
    recurrences = [np.int64([])]
    for base in range(0, len(data) - window + 1, _CACHED_WINDOWS):
        hashes = _substring_hashes(
            data[base : base + _CACHED_WINDOWS + window], anchor_bytes
        )
        min_hashes = hashes
        for step in _doubling_steps(1, window - anchor_bytes + 1):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        changed = min_hashes[1:] != min_hashes[:-1]
        change_idx = np.flatnonzero(np.concatenate(([base == 0], changed)))
        starts.append(base + change_idx)
        anchors.append(min_hashes[change_idx])
        # Positions where the anchor slides out of the window and another occurrence replaces it.
        recurrences.append(
            base
            + np.flatnonzero((hashes[: len(changed)] == min_hashes[:-1]) & ~changed)
        )
    starts = np.concatenate(starts)
    periodic = np.zeros(len(starts), bool)
    periodic[np.searchsorted(starts, np.concatenate(recurrences), "right") - 1] = True
    return starts, np.concatenate(anchors), periodic


def _substring_hashes(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    leading_bytes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
    hashes = arrays.mix64(leading_bytes.astype(np.uint64))
    for step in _doubling_steps(width, length):
        hashes = hashes[:-step] * (0x9E3779B97F4A7C15 + 2 * step) + hashes[step:]
    return hashes


def _doubling_steps(width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that extend a rolling aggregate from ``width`` to ``target_width`` elements."""
    while width < target_width:
        step = min(width, target_width - width)
        yield step
        width += step


def _find_unique_runs(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Suffix-sort complete anchor groups and yield the runs of windows that occur only once."""
    for batch in arrays.rebatch_by_key(batches, "anchor"):
        data, offsets = arrays.byte_view(batch["bytes"])
        window_counts = np.diff(offsets) - window + 1
        starts = arrays.concat_ranges(offsets[:-1], window_counts)
        is_unique = np.zeros(len(data) + 1, bool)
        is_unique[starts] = np.repeat(batch["copies"].to_numpy() == 1, window_counts)
        is_unique[:-1] &= ~flag_repeated_starts(data, starts, window)
        continues_run = np.concatenate(([False], is_unique[:-1] & is_unique[1:]))
        continues_run[offsets] = False
        first = np.flatnonzero(is_unique & ~continues_run)
        last = np.flatnonzero(is_unique[:-1] & ~continues_run[1:])
        segment_idx = np.searchsorted(offsets, first, "right") - 1
        origin = batch["origin"].take(segment_idx)
        yield {
            "key": origin.field("key"),
            "first": origin.field("first").to_numpy() + first - offsets[segment_idx],
            "windows": last - first + 1,
        }


def _spans(window: int, batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the byte spans covered by candidate windows that suffix sorting did not find unique."""
    for batch in batches:
        pairs = zip(batch["runs"], batch["cleared"])
        spans = [
            _repeated_spans(runs.as_py(), unique_runs.as_py() or [], window)
            for runs, unique_runs in pairs
        ]
        yield {"key": batch["key"], "spans": spans}


def _repeated_spans(
    candidate_runs: list[dict], unique_runs: list[dict], window: int
) -> list[dict]:
    # Unique runs lie within candidate runs, so only keep boundaries that occur an odd number of times.
    boundaries: set[int] = set()
    for run in candidate_runs + unique_runs:
        boundaries ^= {run["first"], run["first"] + run["windows"]}
    sorted_boundaries, spans = sorted(boundaries), []
    for first, end in zip(sorted_boundaries[::2], sorted_boundaries[1::2]):
        if not spans or spans[-1]["end"] < first:
            spans.append({"start": first})
        spans[-1]["end"] = end - 1 + window
    return spans


def _remove_spans(
    texts: pa.Array, spans: pa.Array, *, whole_characters: bool
) -> pa.Array:
    remaining = arrays.python_list(texts)
    for row in np.flatnonzero(spans.value_lengths().to_numpy()):
        boundaries = [
            0,
            *(offset for span in spans[row].as_py() for offset in span.values()),
            None,
        ]
        fragments = [
            remaining[row][start:end]
            for start, end in zip(boundaries[::2], boundaries[1::2])
        ]
        if whole_characters:
            fragments = [
                fragment.decode(errors="ignore").encode() for fragment in fragments
            ]
        remaining[row] = b"".join(fragments)
    return pa.array(remaining, pa.binary())
