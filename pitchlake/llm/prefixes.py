"""Exact prefix filtering for set similarity joins, based on the rarest element two sets share.

Based on Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection" (2008).
Elements that occur in exactly the same sets form an equivalence class (``trait``), and classes are
ordered by ascending frequency. Two sets share nothing before their first common class, so their
suffix lengths from that class onward bound their intersection. This gives the maximum size of a
matching set (``reach``) for each set and class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, mode, xxhash64

from pitchlake.llm import arrays
from pitchlake.llm.frames import settle
from pitchlake.operators.keyed import lookup_join
from pitchlake.workspace import release_staged


def prefix_filter_keys(sets: DataFrame, threshold_pct: int) -> DataFrame:
    """Return staged ``(key, trait)`` rows to use as blocking keys in a similarity join.

    Any two sets with a Jaccard similarity of at least ``threshold_pct`` percent share a ``trait``,
    except that pairs with the same non-null ``settled`` value may be skipped.

    ``sets`` is read twice and must have ``key``, the array ``elements``, ``settled`` and ``block``.
    Blocks are bounded in size, and each element is shuffled once for all the sets in a block.
    """
    blocks = sets.select(
        "block", "key", "settled", "elements", xxhash64("key").alias("mark")
    )
    frequency_schema = "block string, element bigint, holders bigint, trait bigint"
    block_counts = settle(
        blocks.groupBy("block").applyInArrow(_element_frequencies, frequency_schema)
    )
    element_classes = (
        block_counts.groupBy("element")
        .agg(F.sum("holders").alias("holders"), bit_xor("trait").alias("trait"))
        .filter("holders > 1")
    )
    shared_elements = lookup_join(
        block_counts.select("block", "element"), element_classes, ["element"], "inner"
    )
    prefix_schema = sets.selectExpr(
        "key", "settled", "0L AS trait", "0L AS need", "0L AS reach"
    ).schema
    prefixes = settle(
        blocks.groupBy("block")
        .cogroup(shared_elements.groupBy("block"))
        .applyInArrow(
            lambda block, shared: _select_prefixes(block, shared, threshold_pct),
            prefix_schema.toNullable(),
        )
    )
    dominant_groups = prefixes.groupBy("trait").agg(mode("settled").alias("leader"))
    flagged_prefixes = settle(
        lookup_join(prefixes, dominant_groups, ["trait"]).withColumn(
            "led", expr("(settled = leader) IS TRUE")
        )
    )
    # Sets in the dominant group are only matched against sets outside it; the rest against all sets.
    match_bounds = (
        flagged_prefixes.withColumn(
            "led", expr("explode(if(led, array(false), array(false, true)))")
        )
        .groupBy("trait", "led")
        .agg(F.min("need").alias("least_need"), F.max("reach").alias("best_reach"))
    )
    blocking_keys = settle(
        lookup_join(flagged_prefixes, match_bounds, ["trait", "led"], "inner")
        .filter("least_need <= reach AND need <= best_reach")
        .select("key", "trait")
    )
    release_staged(block_counts, prefixes, flagged_prefixes)
    return blocking_keys


def _element_frequencies(block: pa.Table) -> pa.Table:
    """Return a block's distinct elements with a count and fingerprint of the sets containing each."""
    values, offsets = arrays.list_view(block["elements"].combine_chunks())
    elements, codes, frequencies = np.unique(
        values, return_inverse=True, return_counts=True
    )
    fingerprints = np.zeros(len(elements), np.int64)
    np.bitwise_xor.at(
        fingerprints, codes, block["mark"].to_numpy()[arrays.row_indices(offsets)]
    )
    block_ids = pa.repeat(block["block"][0], len(elements))
    return pa.table(
        {
            "block": block_ids,
            "element": elements,
            "holders": frequencies,
            "trait": fingerprints,
        }
    )


def _select_prefixes(
    block: pa.Table, shared_elements: pa.Table, threshold_pct: int
) -> pa.Table:
    """Return each set's prefix: the classes whose suffix is long enough to meet the threshold.

    ``need`` is the set's size and ``reach`` is the maximum size of a matching set. Both are scaled
    by ``threshold_pct`` so that they remain integers.
    """
    values, offsets = arrays.list_view(block["elements"].combine_chunks())
    sort_keys = np.column_stack(
        (-shared_elements["holders"].to_numpy(), shared_elements["trait"].to_numpy())
    )
    classes, ranks = np.unique(sort_keys, axis=0, return_inverse=True)
    shared_idx = (
        pc.index_in(values, shared_elements["element"]).fill_null(-1).to_numpy()
    )
    packed_ranks = (
        arrays.row_indices(offsets)[shared_idx >= 0] << 32
        | ranks.ravel()[shared_idx[shared_idx >= 0]]
    )
    unique_packed, counts = np.unique(packed_ranks, return_counts=True)
    row = unique_packed >> 32
    class_offsets = arrays.lengths_to_offsets(counts)
    suffix_lengths = class_offsets[1:] - class_offsets[np.searchsorted(row, row)]
    scaled_sizes = threshold_pct * np.diff(offsets)[row]
    columns = {
        "key": block["key"].take(row),
        "settled": block["settled"].take(row),
        "trait": classes[unique_packed & 0xFFFFFFFF, 1],
        "need": scaled_sizes,
        "reach": (100 + threshold_pct) * suffix_lengths - scaled_sizes,
    }
    return pa.table(columns).filter(100 * suffix_lengths >= scaled_sizes)
