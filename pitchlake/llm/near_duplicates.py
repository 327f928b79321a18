"""Group near-duplicate documents using locality-sensitive hashing (LSH) and exact verification.

Identical texts form one *node*. Nodes whose sketches (see `sketches`) match on a whole band share a
*bucket* and are candidates. Every candidate pair is either compared on its full shingle sets or
already known to be connected, without expanding any bucket into pairs:

1. Assign each node to the *family* (initial cluster) of the best-connected node it shares a bucket
   with, and compare it with that centre. This resolves most of a large group in linear time.
2. Split families into *blocks* of bounded size. If a bucket still contains unconnected nodes, pair
   their blocks into *tiles*. Each tile is processed within one task, which compares the candidates
   and returns only edges between previously unconnected nodes.
3. If a block would be paired with many others, as in a large group of loosely similar texts, match
   its nodes on their rare shingles instead (prefix filtering, see `prefixes`), which loses no edges.
   The cost is superlinear only if many unconnected nodes also share those shingles.
4. Compute connected components from the edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    explode,
    expr,
    first,
    greatest,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
)

from pitchlake.llm import arrays
from pitchlake.llm.components import connected_components
from pitchlake.llm.frames import (
    join_results,
    digest,
    unique_column_name,
    map_batches,
    settle,
    materialize_and_count,
    make_text_udf,
    text_or_empty,
)
from pitchlake.llm.prefixes import prefix_filter_keys
from pitchlake.llm.sketches import PackedSets, Shingles, band_buckets, sketch
from pitchlake.operators.keyed import flag_presence, lookup_join, only_in, salted_join
from pitchlake.session import get_shuffle_partitions
from pitchlake.workspace import release_staged

# Each text counts as at least this many bytes, which also bounds the number of rows per block.
_MIN_TEXT_WEIGHT_BYTES = 2048
# Replicating a text up to this many times is cheaper than counting its shingles across the cluster.
_BLOCK_PAIR_THRESHOLD = 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their shingle sets is at least ``percent``.

    With the default bands, the false negative rate is five in a million at exactly 80 percent, and
    six in a billion at 85 percent. ``block_bytes`` only affects speed and memory use.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 40
    band_bins: int = 6
    block_bytes: int = 1 << 19


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the smallest connected id) and ``kept`` (the row has that id).

    Texts are split on ASCII whitespace, with A to Z lower-cased. A text shorter than the shingle size
    is a single shingle. A text that is null or has no words matches nothing. Rows are matched by text
    only, even if they share an id. Null ids sort last, so ``component_id`` is null only if the
    component has no other id. Duplicate rows get the same values.
    """
    id_col = col(doc_id)

    def build_output_columns(result: Column) -> dict[str, Column]:
        component_id = when(result.n_shingles > 0, result.root.id).otherwise(id_col)
        return {
            "n_shingles": result.n_shingles,
            "component_id": component_id,
            "kept": component_id.eqNullSafe(id_col),
        }

    return join_results(
        docs,
        digest(text_or_empty(text)),
        _find_component_roots(docs, similarity, doc_id, text),
        build_output_columns,
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per group: the one with the smallest id, breaking ties by smallest digest.

    Rows with the same id and text are deduplicated. Apart from that, all rows without words are kept.
    """
    key = digest(text_or_empty(text))
    identity_col = unique_column_name(docs, "_identity")
    keyed_df = docs.withColumn(
        identity_col, struct(col(doc_id).alias("id"), key.alias("key"))
    )
    identities_df = keyed_df.select(f"{identity_col}.*").distinct()
    duplicates_df = (
        lookup_join(
            identities_df,
            _find_component_roots(docs, similarity, doc_id, text),
            ["key"],
            "inner",
        )
        .filter("n_shingles > 0 AND NOT (key = root.key AND id <=> root.id)")
        .select(struct("id", "key").alias(identity_col))
    )
    # The deduplication and the anti join use the same key, so the texts are shuffled only once.
    deduplicated_df = keyed_df.dropDuplicates([identity_col])
    return deduplicated_df.join(duplicates_df, identity_col, "left_anti").drop(
        identity_col
    )


def _find_component_roots(
    docs: DataFrame, similarity: SimilarityConfig, doc_id: str, text: str
) -> DataFrame:
    """Return the ``key``, ``n_shingles`` and component ``root`` node of each distinct text."""
    texts = docs.select(
        col(doc_id).alias("id"),
        digest(text_or_empty(text)).alias("key"),
        text_or_empty(text).alias("text"),
    ).withColumn("node", expr("struct(id IS NULL AS unnamed, id, key)"))
    lsh_udf = make_text_udf(
        partial(_compute_lsh_buckets, similarity),
        "struct<n_shingles: bigint, buckets: array<bigint>>",
    )
    nodes_df = settle(
        texts.withColumn("sketch", lsh_udf("text"))
        .groupBy("key")
        .agg(F.min("node").alias("node"), first("sketch").alias("sketch"))
        .select("key", "node", "sketch.*")
    )
    members_df = _members(nodes_df, texts, similarity.block_bytes)
    star_edges_df = _verify(_build_star_tiles(members_df), similarity)
    blocks = _assign_blocks(members_df, star_edges_df)
    cross_edges_df = _find_cross_component_edges(members_df, blocks, similarity)
    components_df = connected_components(
        star_edges_df.union(cross_edges_df)
    ).selectExpr("node.key", "root")
    roots_df = settle(
        nodes_df.join(components_df, "key", "left").selectExpr(
            "key", "n_shingles", "coalesce(root, node) AS root"
        )
    )
    release_staged(nodes_df, members_df, star_edges_df, blocks, cross_edges_df)
    return roots_df


def _compute_lsh_buckets(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles = Shingles(texts, similarity.shingle_words)
    sizes = shingles.set_sizes()
    sketches = sketch(
        shingles.hashes(), shingles.offsets, similarity.bands * similarity.band_bins
    )
    buckets = band_buckets(sketches, similarity.bands)[sizes > 0].ravel()
    offsets = arrays.lengths_to_offsets((sizes > 0) * similarity.bands)
    return arrays.struct_array(
        n_shingles=sizes, buckets=arrays.list_array(buckets, offsets)
    )


def _members(nodes_df: DataFrame, texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return the nodes that share a bucket, with their text, family and bucket ``leaders``.

    A node's ``rank`` is the total size of its shared buckets, which is highest at the centre of a
    group. A bucket's leader is its highest-ranked node.
    """
    node_buckets_df = nodes_df.select("key", explode("buckets").alias("bucket"))
    shared_buckets_df = node_buckets_df.groupBy("bucket").count().filter("count > 1")
    total_bucket_size = F.sum("count").over(Window.partitionBy("key")).alias("reach")
    ranked_df = settle(
        lookup_join(node_buckets_df, shared_buckets_df, ["bucket"], "inner").select(
            "bucket", struct(total_bucket_size, "key").alias("rank")
        )
    )
    leaders_df = ranked_df.groupBy("bucket").agg(F.max("rank").alias("leader"))
    assignments_df = (
        lookup_join(ranked_df, leaders_df, ["bucket"], "inner")
        .groupBy("rank.key")
        .agg(
            expr("max(leader).key AS family"),
            expr("collect_list(struct(bucket, leader.key AS leader)) AS leaders"),
        )
    )
    member_texts_df = settle(
        lookup_join(texts, assignments_df, ["key"], "inner")
        .groupBy("key", "family")
        .agg(
            F.min("node").alias("node"),
            *(first(c).alias(c) for c in ("leaders", "text")),
        )
    )
    split_counts_df = member_texts_df.groupBy("family").agg(
        ceil(F.sum(_text_weight()) / block_bytes).alias("pieces")
    )
    members_df = settle(
        lookup_join(member_texts_df, split_counts_df, ["family"]).withColumn(
            "piece", pmod(xxhash64("key"), "pieces")
        )
    )
    release_staged(ranked_df, member_texts_df)
    return members_df


def _text_weight() -> Column:
    return greatest(octet_length("text"), lit(_MIN_TEXT_WEIGHT_BYTES))


def _build_star_tiles(members_df: DataFrame) -> DataFrame:
    """Build tiles that each pair a family's centre with one split (``piece``) of that family."""
    leaves_df = members_df.filter("key != family").withColumn("probes", lit(False))
    splits_df = leaves_df.selectExpr("family AS key", "family", "piece").distinct()
    centres_df = lookup_join(
        splits_df, members_df.drop("family", "piece"), ["key"], "inner"
    )
    return leaves_df.unionByName(centres_df.withColumn("probes", lit(True))).selectExpr(
        "concat(hex(family), ' ', piece) AS tile",
        "probes",
        "NOT probes AS probed",
        "key AS label",
        "node",
        "leaders.bucket AS buckets",
        "text",
    )


def _assign_blocks(members_df: DataFrame, star_edges_df: DataFrame) -> DataFrame:
    """Assign each member a ``block``. Blocks with the same non-null ``settled`` family are connected."""
    linked_df = star_edges_df.selectExpr("other.key", "true AS linked")
    return settle(
        members_df.join(linked_df, "key", "left")
        .withColumn("settled", expr("if(linked OR key = family, family, NULL)"))
        .withColumn(
            "block", expr("concat_ws(' ', hex(family), piece, settled IS NULL)")
        )
        .select("key", "block", "settled", "leaders")
    )


def _find_cross_component_edges(
    members_df: DataFrame, blocks: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find the edges between members that aren't yet known to be connected."""
    block_pairs_df = settle(_candidate_block_pairs(blocks))
    pair_counts_df = block_pairs_df.groupBy("block").count()
    hot_blocks_df, n_hot_blocks = materialize_and_count(
        pair_counts_df.filter(col("count") > _BLOCK_PAIR_THRESHOLD)
    )
    labelled_df = members_df.join(blocks.select("key", "settled"), "key")
    tile_assignments_df = _expand_block_pairs(blocks, block_pairs_df)
    prefix_keys_df = None
    if n_hot_blocks:
        hot_pairs_df = only_in(block_pairs_df, hot_blocks_df, ["block"])
        flagged_pairs_df = flag_presence(
            block_pairs_df, hot_pairs_df, ["low", "high"], "crowded"
        )
        savings_df = (
            flagged_pairs_df.filter("crowded")
            .groupBy("block")
            .agg(count("*").alias("saved"))
        )
        hot_nodes_df = lookup_join(blocks, savings_df, ["block"], "inner").select(
            "key", "block", "saved"
        )
        prefix_keys_df = _select_prefix_keys(
            labelled_df.join(hot_nodes_df, "key"), similarity
        )
        fallback_df = only_in(blocks, prefix_keys_df.filter("NOT cheap"), ["key"])
        tile_assignments_df = (
            _expand_block_pairs(blocks, flagged_pairs_df.filter("NOT crowded"))
            .union(_expand_prefix_pairs(prefix_keys_df.filter("cheap")))
            .union(
                _expand_block_pairs(fallback_df, _candidate_block_pairs(fallback_df))
            )
        )
    tiles = lookup_join(labelled_df, tile_assignments_df, ["key"], "inner").selectExpr(
        "concat(low, ' ', high) AS tile",
        "block = low AS probes",
        "block = high AS probed",
        "coalesce(settled, key) AS label",
        "node",
        "leaders.bucket AS buckets",
        "text",
    )
    cross_edges_df = _verify(tiles, similarity)
    release_staged(block_pairs_df, hot_blocks_df, prefix_keys_df)
    return cross_edges_df


def _candidate_block_pairs(blocks: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) with unconnected nodes in a shared bucket.

    Each pair has one row per ``block`` in it. If two nodes in a bucket are unconnected, at least one
    is not known to be connected to the bucket's leader. Only those unresolved nodes drive the join,
    so a bucket whose nodes are all connected to its leader produces no pairs.
    """
    block_buckets_df = blocks.select("block", "settled", inline("leaders")).distinct()
    unresolved_df = block_buckets_df.filter("NOT settled <=> leader").selectExpr(
        "bucket", "block AS stray", "settled AS stray_settled"
    )
    return (
        salted_join(unresolved_df, block_buckets_df, ["bucket"])
        .filter("settled IS NULL OR NOT settled <=> stray_settled")
        .selectExpr("least(block, stray) AS low", "greatest(block, stray) AS high")
        .distinct()
        .withColumn("block", expr("explode(array_distinct(array(low, high)))"))
    )


def _expand_block_pairs(blocks: DataFrame, block_pairs_df: DataFrame) -> DataFrame:
    """Replicate each node once for every block pair that includes its block."""
    return lookup_join(blocks, block_pairs_df, ["block"], "inner").select(
        "key", "block", "low", "high"
    )


def _select_prefix_keys(crowd: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the prefix keys (``trait``) to match nodes on, with each key's split count (``pieces``).

    Each node divides its ``saved`` replicas evenly among its prefix keys as a budget. A key is
    ``cheap`` if that budget covers its tiles, so all cheap keys together need no more replication
    than pairing the blocks would.
    """
    shingle_hashes = make_text_udf(
        partial(_shingle_hashes, similarity), "array<bigint>"
    )("text")
    shingled_df = crowd.withColumns(
        {"weight": _text_weight(), "elements": shingle_hashes}
    )
    shingle_sets_df = settle(
        shingled_df.select("key", "block", "settled", "saved", "weight", "elements")
    )
    prefixes_df = prefix_filter_keys(shingle_sets_df, similarity.percent)
    prefix_costs_df = (
        prefixes_df.join(shingle_sets_df, "key")
        .withColumn("share", col("saved") / count("*").over(Window.partitionBy("key")))
        .groupBy("trait")
        .agg(
            count("*").alias("nodes"),
            ceil(F.sum("weight") / similarity.block_bytes).alias("pieces"),
            avg("share").alias("share"),
        )
        .filter("nodes > 1")
        .selectExpr("trait", "pieces", "pieces <= share AS cheap")
    )
    prefix_keys_df = settle(
        lookup_join(prefixes_df, prefix_costs_df, ["trait"], "inner")
    )
    release_staged(shingle_sets_df, prefixes_df)
    return prefix_keys_df


def _shingle_hashes(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    hashes, offsets = Shingles(texts, similarity.shingle_words).set_hashes()
    return arrays.list_array(hashes.view(np.int64), offsets)


def _expand_prefix_pairs(prefix_keys_df: DataFrame) -> DataFrame:
    """Like `_expand_block_pairs`, but treat each prefix key's splits as blocks and pair them all."""
    return prefix_keys_df.selectExpr(
        "key",
        "concat(trait, '/', pmod(xxhash64(key), pieces)) AS block",
        "explode(transform(sequence(0, pieces - 1), piece -> concat(trait, '/', piece))) AS other",
    ).selectExpr(
        "key", "block", "least(block, other) AS low", "greatest(block, other) AS high"
    )


def _verify(tiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Verify each tile's candidates and return edges from probe nodes (``one``) to targets (``other``)."""
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    schema = tiles.selectExpr("node AS one", "node AS other").schema
    return settle(
        map_batches(
            partitioned_df.sortWithinPartitions("tile"),
            partial(_find_similar_edges, similarity),
            schema,
        )
    )


def _find_similar_edges(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    for batch in arrays.rebatch_by_key(batches, "tile"):
        pairs = np.int64(list(_spanning_pairs(batch, similarity))).reshape(-1, 2)
        yield {
            "one": batch["node"].take(pairs[:, 0]),
            "other": batch["node"].take(pairs[:, 1]),
        }


def _spanning_pairs(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield index pairs of similar rows that share a tile and a bucket, skipping those already connected."""
    shingles = Shingles(batch["text"], similarity.shingle_words)
    shingle_sets = PackedSets(shingles.identities(), shingles.offsets)
    buckets = PackedSets(*arrays.list_view(batch["buckets"]))
    is_probe, is_target = (
        batch[side].to_numpy(zero_copy_only=False) for side in ("probes", "probed")
    )
    labels = batch["label"].dictionary_encode().indices.to_numpy().copy()
    for start, end in pairwise(arrays.group_offsets(batch["tile"])):
        tile_labels = labels[start:end]
        for row in start + np.flatnonzero(is_probe[start:end]):
            is_target[row] = False
            candidates = start + np.flatnonzero(
                is_target[start:end] & (tile_labels != labels[row])
            )
            if not len(candidates):
                continue
            candidates = candidates[buckets.overlaps(row, candidates) > 0]
            overlap_sizes = shingle_sets.overlaps(row, candidates)
            union_sizes = (
                shingle_sets.sizes[row] + shingle_sets.sizes[candidates] - overlap_sizes
            )
            matches = candidates[
                100 * overlap_sizes >= similarity.percent * union_sizes
            ]
            merged_labels, first_indices = np.unique(labels[matches], return_index=True)
            tile_labels[np.isin(tile_labels, merged_labels)] = labels[row]
            yield from ((row, other) for other in matches[first_indices])
