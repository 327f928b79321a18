"""Store token ids in binary files with random access to each document.

Short documents compress poorly on their own, so all documents share one zstandard dictionary
trained on serialised id arrays. Directory layout:

    dictionary.zdict   the compression dictionary
    shards/*.bin       a header (magic, bytes per id, SHA-256 of the dictionary), followed by one
                       zstandard frame of little-endian ids per document, sorted by document id
    index/             Parquet: doc_id, start, n_tokens, shard, offset, size

Each task attempt writes a uniquely named shard, and the index only references the attempt that
Spark commits. The index is written last, so its presence marks the directory as complete.
"""

from __future__ import annotations

import hashlib
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, expr, octet_length, xxhash64

from pitchlake.llm import arrays
from pitchlake.llm.byte_pairs import TokenizerFile
from pitchlake.llm.frames import map_batches, settle, share, valid_utf8_text
from pitchlake.operators.keyed import lookup_join
from pitchlake.operators.ordered import with_running_totals
from pitchlake.session import get_shuffle_partitions
from pitchlake.sources.locations import Location
from pitchlake.workspace import release_staged, exists

_HEADER_FORMAT = "<7sB32s"
_MAGIC = b"TOKIDS1"
_DICTIONARY_FILE = "dictionary.zdict"


@dataclass(frozen=True)
class CompressionConfig:
    """Zstandard settings. None of them affect the ids that are read back.

    The dictionary is trained on up to ``sample_rows`` texts of at most ``sample_text_bytes`` each.
    """

    level: int = 3
    dictionary_bytes: int = 64 << 10
    sample_rows: int = 1000
    sample_text_bytes: int = 8 << 10


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer: TokenizerFile,
    end_id: int,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    compression: CompressionConfig = CompressionConfig(),
) -> None:
    """Tokenize each text, append ``end_id``, and write to ``path``, which must not already exist.

    A null or empty text is encoded as just ``end_id``. No rows are dropped: null document ids sort
    last, and rows with duplicate ids are ordered by text hash. Other columns are ignored.
    """
    spark = docs.sparkSession
    if exists(spark, path):
        raise FileExistsError(path)
    texts = docs.select(
        col(doc_id).alias("doc_id"), valid_utf8_text(text).alias("text")
    )
    id_bytes = 2 if max(tokenizer.greatest_id, end_id) < 1 << 16 else 4
    serialiser = _TokenSerialiser(tokenizer, end_id, id_bytes)
    dictionary = _train_dictionary(texts, serialiser, compression)
    location = Location.of(spark, path)
    fs, base_dir = location.connect()
    fs.create_dir(f"{base_dir}/shards")
    with fs.open_output_stream(f"{base_dir}/{_DICTIONARY_FILE}") as stream:
        stream.write(dictionary)

    sort_keys = (asc_nulls_last("doc_id"), xxhash64("text"))
    partitioned = texts.repartitionByRange(get_shuffle_partitions(spark), *sort_keys)
    write = partial(
        _write_shard, location, share(spark, serialiser), dictionary, compression.level
    )
    entries = settle(
        map_batches(
            partitioned.sortWithinPartitions(*sort_keys),
            write,
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()},"
            " start bigint, n_tokens bigint, shard string, offset bigint, size bigint",
        )
    )
    shard_totals = entries.groupBy("shard").agg(F.sum("n_tokens").alias("tokens"))
    running_totals = with_running_totals(
        shard_totals, [], ["shard"], through=col("tokens")
    )
    index = lookup_join(
        entries,
        running_totals.selectExpr("shard", "through - tokens AS base"),
        ["shard"],
    )
    index.withColumn("start", expr("base + start")).drop("base").write.parquet(
        f"{path}/index"
    )
    release_staged(entries)


def read_token_files(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    *,
    packed: bool = False,
) -> DataFrame:
    """Read ``(doc_id, start, n_tokens, ids)`` for documents whose index rows match ``where``.

    Only matching frames are read. ``start`` is the document's global token offset. ``ids`` is an
    array, or little-endian uint32 bytes if ``packed`` is set. Reading fails if a frame is corrupt
    or a shard was written with a different dictionary.
    """
    index = spark.read.parquet(f"{path}/index").filter(where)
    return map_batches(
        index.repartitionByRange(
            get_shuffle_partitions(spark), "start"
        ).sortWithinPartitions("start"),
        partial(_read_frames, Location.of(spark, path), packed),
        f"doc_id {index.schema['doc_id'].dataType.simpleString()},"
        f" start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}",
    )


@dataclass(frozen=True)
class _TokenSerialiser:
    tokenizer: TokenizerFile
    end_id: int
    id_bytes: int

    def __call__(self, texts: pa.Array) -> list[bytes]:
        ids, offsets = self.tokenizer.encode(texts)
        terminated_ids = np.insert(
            ids.astype(f"<u{self.id_bytes}"), offsets[1:], self.end_id
        )
        return arrays.python_list(
            arrays.binary_array(terminated_ids, offsets + np.arange(len(offsets)))
        )


def _train_dictionary(
    texts: DataFrame, serialiser: _TokenSerialiser, compression: CompressionConfig
) -> bytes:
    sample_modulus = max(1, texts.count() // compression.sample_rows)
    sample_hash = xxhash64("doc_id", "text")
    sample = (
        texts.filter(sample_hash % sample_modulus == 0)
        .filter(octet_length("text") <= compression.sample_text_bytes)
        .orderBy(sample_hash)
        .limit(compression.sample_rows)
        .toArrow()
    )
    examples = serialiser(sample["text"].combine_chunks())
    try:
        return zstandard.train_dictionary(
            compression.dictionary_bytes, examples
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data, so fall back to the examples as a raw-content dictionary.
        return b"".join(examples)[-compression.dictionary_bytes :]


def _write_shard(
    location: Location,
    shared: Broadcast,
    dictionary: bytes,
    level: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict]:
    if (first_batch := next(batches, None)) is None:
        return
    serialiser = shared.value
    compress = zstandard.ZstdCompressor(
        level,
        zstandard.ZstdCompressionDict(dictionary),
        write_checksum=True,
        write_dict_id=False,
    ).compress
    fs, base_dir = location.connect()
    shard = f"{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex[:12]}.bin"
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, serialiser.id_bytes, hashlib.sha256(dictionary).digest()
    )
    with fs.open_output_stream(f"{base_dir}/shards/{shard}") as stream:
        start, offset = 0, stream.write(header)
        for batch in chain([first_batch], batches):
            for chunk in arrays.iter_slices(arrays.byte_view(batch["text"])[1]):
                documents = serialiser(batch["text"][chunk])
                frames = list(map(compress, documents))
                stream.write(b"".join(frames))
                starts = (
                    start
                    + arrays.lengths_to_offsets(list(map(len, documents)))
                    // serialiser.id_bytes
                )
                offsets = offset + arrays.lengths_to_offsets(list(map(len, frames)))
                start, offset = starts[-1], offsets[-1]
                yield {
                    "doc_id": batch["doc_id"][chunk],
                    "start": starts[:-1],
                    "n_tokens": np.diff(starts),
                    "shard": [shard] * len(frames),
                    "offset": offsets[:-1],
                    "size": np.diff(offsets),
                }


def _read_frames(
    location: Location, packed: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[dict]:
    fs, base_dir = location.connect()
    with fs.open_input_stream(f"{base_dir}/{_DICTIONARY_FILE}") as stream:
        dictionary = stream.readall()
    decompress = zstandard.ZstdDecompressor(
        zstandard.ZstdCompressionDict(dictionary)
    ).decompress
    for entries in _shard_slices(batches):
        shard = entries["shard"][0].as_py()
        with fs.open_input_file(f"{base_dir}/shards/{shard}") as file:
            header = file.read_at(struct.calcsize(_HEADER_FORMAT), 0)
            magic, id_bytes, dictionary_hash = struct.unpack(_HEADER_FORMAT, header)
            if (magic, dictionary_hash) != (
                _MAGIC,
                hashlib.sha256(dictionary).digest(),
            ):
                raise ValueError(
                    f"Shard {shard} was not written with this folder's dictionary."
                )
            documents = list(map(decompress, _iter_frames(file, entries)))
        ids = np.frombuffer(b"".join(documents), f"<u{id_bytes}").astype("<i4")
        offsets = arrays.lengths_to_offsets(list(map(len, documents))) // id_bytes
        yield {
            "doc_id": entries["doc_id"],
            "start": entries["start"],
            "n_tokens": np.diff(offsets),
            "ids": (arrays.binary_array if packed else arrays.list_array)(ids, offsets),
        }


def _shard_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split index batches into single-shard slices with a bounded total token count."""
    for batch in batches:
        for start, end in pairwise(arrays.group_offsets(batch["shard"])):
            entries = batch[start:end]
            byte_offsets = arrays.lengths_to_offsets(4 * entries["n_tokens"].to_numpy())
            yield from (entries[chunk] for chunk in arrays.iter_slices(byte_offsets))


def _iter_frames(file: pa.NativeFile, entries: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the frame for each index entry, coalescing contiguous frames into a single read."""
    offsets = entries["offset"].to_numpy()
    sizes = entries["size"].to_numpy()
    gaps = np.flatnonzero(offsets[1:] != (offsets + sizes)[:-1]) + 1
    for start, end in pairwise([0, *gaps, len(offsets)]):
        bounds = arrays.lengths_to_offsets(sizes[start:end])
        buffer = file.read_at(bounds[-1], offsets[start])
        yield from (buffer[low:high] for low, high in pairwise(bounds))
