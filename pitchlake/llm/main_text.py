"""Extract the main text of web pages by diffing each page against those with the nearest URLs.

Pages on the same host that are adjacent in path order usually share a template. Their lines are
aligned by longest common subsequence, and the shared lines are removed. There are two safeguards:

- Real content can also be shared, through a quotation or another version of the page. Versions are
  therefore excluded as neighbours, and a line is removed only if it aligns with two neighbours, or
  with all eight for prose inside ``<article>``.
- Adverts, menus and comments can differ on every page, so alignment misses them. Lines that the
  markup identifies as boilerplate (see `html_lines`) are therefore removed as well.

Pages are compared by line hashes only, and hosts of any size are range-partitioned into blocks. To
join the results back, each page is shuffled as compressed lines; its HTML is shuffled only if the
caller keeps that column.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise
from os.path import commonprefix
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    concat,
    concat_ws,
    explode,
    expr,
    lit,
    sequence,
    sha2,
    substring_index,
    xxhash64,
    zeroifnull,
)

from pitchlake.llm import arrays
from pitchlake.llm.alignment import longest_common_subsequence
from pitchlake.llm.frames import (
    join_results,
    digest,
    unique_column_name,
    map_batches,
    settle,
    make_text_udf,
    text_or_empty,
    valid_utf8_text,
)
from pitchlake.llm.html_lines import FURNITURE, PROSE, visible_lines
from pitchlake.llm.url_filter import extract_host_and_path
from pitchlake.operators.ordered import with_running_totals
from pitchlake.session import get_shuffle_partitions
from pitchlake.workspace import release_staged

_NUM_NEIGHBOURS = 2
_NUM_PROSE_NEIGHBOURS = 8
_NEAR_DUPLICATE_THRESHOLD = 0.8
_LINE_FEATURES_SCHEMA = (
    "struct<hashes: array<bigint>, lengths: array<int>, kinds: binary>"
)


def extract_main_text(
    pages: DataFrame, *, url: str = "url", html: str = "html", block_pages: int = 128
) -> DataFrame:
    """Add ``text`` (the remaining text blocks, joined by newlines) and ``n_shared_lines``.

    Null or empty HTML produces empty text. A page with no host, or the only page on its host, has no
    neighbours and is cleaned using its markup only. Rows with the same URL and HTML count as one
    page, and path ties are broken by digest. ``block_pages`` only affects speed and memory use.

    Two pages are versions of each other if their URLs match ignoring the fragment, or if their common
    lines make up at least 80 percent of the union of their text. A page surrounded only by its own
    versions has no neighbours to compare against.
    """
    key = digest(concat(sha2(text_or_empty(url), 256), text_or_empty(html)))
    line_features_udf = make_text_udf(_extract_line_features, _LINE_FEATURES_SCHEMA)
    features_df = settle(
        pages.select(
            key.alias("key"),
            xxhash64(substring_index(text_or_empty(url), "#", 1)).alias("address"),
            *(
                part.alias(name)
                for name, part in extract_host_and_path(valid_utf8_text(url)).items()
            ),
            line_features_udf(valid_utf8_text(html)).alias("outline"),
        )
        .filter("host != ''")
        .dropDuplicates(["key"])
        .select("key", "address", "host", "path", "outline.*")
    )
    ranked_df = with_running_totals(features_df, ["host"], ["path", "key"], rank=lit(1))
    # Replicate pages near a block boundary into adjacent blocks, where they may be needed as neighbours.
    block_bounds = [
        f"greatest(rank {sign} {_NUM_PROSE_NEIGHBOURS}, 0) div {block_pages}"
        for sign in "-+"
    ]
    blocks_df = (
        ranked_df.withColumn("number", explode(sequence(*map(expr, block_bounds))))
        .withColumn("at_home", expr(f"number = rank div {block_pages}"))
        .withColumn("block", concat_ws("/", "host", "number"))
        .repartition(get_shuffle_partitions(pages.sparkSession), "block")
        .sortWithinPartitions("block", "rank")
        .select(
            "block", "at_home", "key", "address", "path", "hashes", "lengths", "kinds"
        )
    )
    shared_lines_df = settle(
        map_batches(blocks_df, _find_template_lines, "key binary, lines array<int>")
    )
    release_staged(features_df)
    lines_col = unique_column_name(pages, "_lines")
    remove_shared_udf = make_text_udf(_remove_shared_lines, "string")
    return join_results(
        pages.withColumn(
            lines_col, make_text_udf(_compress_lines, "binary")(valid_utf8_text(html))
        ),
        key,
        shared_lines_df,
        lambda result: {
            "text": remove_shared_udf(lines_col, result.lines),
            "n_shared_lines": zeroifnull(array_size(result.lines)),
        },
    ).drop(lines_col)


class _Page(NamedTuple):
    """Line features of a page. ``content`` maps each non-boilerplate line's hash to its length."""

    address: int
    path: str
    hashes: list[int]
    kinds: bytes
    content: dict[int, int]
    size: int

    def is_version_of(self, other: _Page) -> bool:
        overlap_size = sum(
            self.content[line_hash]
            for line_hash in self.content.keys() & other.content.keys()
        )
        union_size = self.size + other.size - overlap_size
        return (
            self.address == other.address
            or overlap_size >= _NEAR_DUPLICATE_THRESHOLD * union_size
        )


def _extract_line_features(pages: pa.Array) -> pa.Array:
    lines = list(map(visible_lines, arrays.python_list(pages)))
    hashes = [
        xxhash.xxh3_64_intdigest(line.text.encode()) for page in lines for line in page
    ]
    lengths = [len(line.text) for page in lines for line in page]
    kinds = [line.kind for page in lines for line in page]
    offsets = arrays.lengths_to_offsets(list(map(len, lines)))
    return arrays.struct_array(
        hashes=arrays.list_array(np.uint64(hashes).view(np.int64), offsets),
        lengths=arrays.list_array(np.int32(lengths), offsets),
        kinds=arrays.binary_array(np.uint8(kinds), offsets),
    )


def _find_template_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield the indices of the shared template lines for each page that has any."""
    for batch in arrays.rebatch_by_key(batches, "block"):
        pages = list(_iter_pages(batch))
        is_primary = arrays.python_list(batch["at_home"])
        lines_by_row = {}
        for start, end in pairwise(arrays.group_offsets(batch["block"]).tolist()):
            block = pages[start:end]
            for index, page in enumerate(block):
                if is_primary[start + index] and (
                    lines := _shared_line_indices(page, _nearest_pages(block, index))
                ):
                    lines_by_row[start + index] = lines
        yield {
            "key": batch["key"].take(np.int64(list(lines_by_row))),
            "lines": list(lines_by_row.values()),
        }


def _iter_pages(batch: pa.RecordBatch) -> Iterator[_Page]:
    values, offsets = arrays.list_view(batch["hashes"])
    lengths, _ = arrays.list_view(batch["lengths"])
    rows = zip(
        *(arrays.python_list(batch[name]) for name in ("address", "path", "kinds"))
    )
    for (url_hash, path, kinds), (start, end) in zip(rows, pairwise(offsets)):
        hashes = values[start:end].tolist()
        lines = zip(hashes, lengths[start:end].tolist(), kinds)
        content = {
            line_hash: length for line_hash, length, kind in lines if kind != FURNITURE
        }
        yield _Page(url_hash, path, hashes, kinds, content, sum(content.values()))


def _nearest_pages(block: list[_Page], page_index: int) -> list[_Page]:
    """Return the neighbours that aren't versions of the page, longest common path prefix first."""
    page = block[page_index]
    ranked = sorted(
        (
            -len(commonprefix((page.path, block[index].path))),
            abs(index - page_index),
            index,
        )
        for index in range(
            page_index - _NUM_PROSE_NEIGHBOURS, page_index + _NUM_PROSE_NEIGHBOURS + 1
        )
        if 0 <= index < len(block) and not page.is_version_of(block[index])
    )
    return [block[index] for _, _, index in ranked[:_NUM_PROSE_NEIGHBOURS]]


def _shared_line_indices(page: _Page, neighbours: list[_Page]) -> list[int]:
    """Return the template line indices, ignoring neighbours with no lines in common (e.g. error pages)."""
    alignments = (
        longest_common_subsequence(page.hashes, neighbour.hashes)
        for neighbour in neighbours
    )
    matches = list(map(set, filter(None, alignments))) or [set()]
    shared = {
        index
        for index in set.intersection(*matches[:_NUM_NEIGHBOURS])
        if page.kinds[index] != PROSE
    }
    if len(matches) == _NUM_PROSE_NEIGHBOURS:
        shared |= set.intersection(*matches)
    return sorted(shared)


def _compress_lines(pages: pa.Array) -> pa.Array:
    """Compress each page's visible lines, leaving boilerplate lines blank to preserve line indices."""
    compress = zstandard.ZstdCompressor().compress
    frames = []
    for page in arrays.python_list(pages):
        lines = (
            "" if line.kind == FURNITURE else line.text for line in visible_lines(page)
        )
        frames.append(compress("\n".join(lines).encode()))
    return pa.array(frames, pa.binary())


def _remove_shared_lines(frames: pa.Array, shared: pa.Array) -> pa.Array:
    decompress = zstandard.ZstdDecompressor().decompress
    texts = []
    for frame, line_indices in zip(arrays.python_list(frames), shared.to_pylist()):
        lines = decompress(frame).split(b"\n")
        for index in line_indices or ():
            lines[index] = b""
        texts.append(b"\n".join(filter(None, lines)))
    return pa.array(texts, pa.string())
