"""SentencePiece encoding and decoding of a text column, without a shuffle.

The sentencepiece package is only used to read the model file; `viterbi` does the segmentation. No
piece contains a space after a non-space character, so words can be segmented independently and each
task encodes a distinct word only once.
"""

from __future__ import annotations

import struct
from dataclasses import dataclass, fields
from functools import cached_property, partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from pitchlake.llm import arrays
from pitchlake.llm.frames import derive_columns, share, make_text_udf, valid_utf8_text
from pitchlake.llm.viterbi import Segmenter
from pitchlake.llm.word_cache import WordCache

_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"
_SPACE = ord(" ")


@dataclass(frozen=True)
class SentencePieceModel:
    """A SentencePiece vocabulary: the bytes for each id, text piece ids and scores, and byte fallback ids."""

    surfaces: list[bytes]
    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    by_merges: bool

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a unigram or BPE model. It must be lossless: byte fallback enabled and no normalisation."""
        processor = SentencePieceProcessor(model_file=path)
        surfaces, ids, scores, byte_ids = [], {}, {}, {}
        for piece_id in range(processor.vocab_size()):
            piece = processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if processor.is_byte(piece_id):
                surfaces.append(bytes.fromhex(piece[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(processor.decode([piece_id]).encode())
            else:
                surfaces.append(piece.encode())
                ids[piece], scores[piece] = piece_id, processor.get_score(piece_id)
        probe = "A  \N{LATIN SMALL LIGATURE FI}\n"
        if (
            len(byte_ids) < 256
            or processor.normalize(probe).replace(_SPACE_MARK, " ") != f" {probe}"
        ):
            raise ValueError(
                "The model must fall back to bytes, and only add a leading space."
            )
        if any(" " in piece.lstrip(" ") for piece in ids):
            raise ValueError("The model has pieces that span words.")
        ordered_byte_ids = [piece_id for _, piece_id in sorted(byte_ids.items())]
        return cls(
            surfaces,
            ids,
            scores,
            ordered_byte_ids,
            by_merges=not _is_unigram(processor),
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of piece ids. Texts must not be null."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        data, offsets = arrays.byte_view(prefixed)
        word_starts = data == _SPACE
        word_starts[1:] &= data[:-1] != _SPACE
        return arrays.list_array(*self._cache.encode(data, offsets, word_starts))

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of piece ids to bytes."""
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, piece_offsets = arrays.byte_view(
            self._surfaces.take(ids.flatten()).fill_null(b"")
        )
        decoded = arrays.binary_array(data, piece_offsets[offsets])
        trimmed = pc.binary_replace_slice(decoded, 0, 1, "")
        return pc.if_else(pc.starts_with(decoded, " "), trimmed, decoded)

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self.surfaces, pa.binary())

    @cached_property
    def _cache(self) -> WordCache:
        segment = Segmenter(self.scores, by_merges=self.by_merges).stream
        pack = struct.Struct("i").pack
        byte_ids = self.byte_ids
        get_packed_id = {
            piece: pack(piece_id) for piece, piece_id in self.ids.items()
        }.get

        def encode_as_bytes(character: str) -> bytes:
            return b"".join(pack(byte_ids[byte]) for byte in character.encode())

        def encode_word(word: bytes) -> bytes:
            return b"".join(
                [
                    get_packed_id(piece) or encode_as_bytes(piece)
                    for piece in segment(word.decode())
                ]
            )

        return WordCache(partial(map, encode_word))


def encode_pieces(
    docs: DataFrame,
    model: SentencePieceModel,
    text: str = "text",
    *,
    verify: bool = False,
) -> DataFrame:
    """Add an ``ids`` column of piece ids, without BOS or EOS. Null or empty text gives an empty list.

    The ids match those of the sentencepiece package, including tie-breaking, with one exception: a
    literal U+2581 is encoded as bytes rather than treated as a space, so every text round-trips.
    ``verify`` adds a ``round_trip`` column indicating whether the ids decode to the original text.
    """
    broadcast_model = share(docs.sparkSession, model)
    if not verify:
        encode_udf = make_text_udf(
            lambda texts: broadcast_model.value.encode(texts), "array<int>"
        )
        return docs.withColumn("ids", encode_udf(valid_utf8_text(text)))
    encode_udf = make_text_udf(
        partial(_encode_and_verify, broadcast_model),
        "struct<ids: array<int>, same: boolean>",
    )
    return derive_columns(
        docs,
        encode_udf(valid_utf8_text(text)),
        lambda result: {"ids": result.ids, "round_trip": result.same},
    )


def decode_pieces(
    df: DataFrame, model: SentencePieceModel, ids: str = "ids"
) -> DataFrame:
    """Decode piece ids into a ``decoded`` text column.

    Control ids, null ids and null lists decode to an empty string, and invalid UTF-8 is replaced with
    U+FFFD. An id outside the vocabulary raises an error.
    """
    broadcast_model = share(df.sparkSession, model)
    decode_udf = arrow_udf(
        lambda id_lists: broadcast_model.value.decode(id_lists), "binary"
    )
    return df.withColumn("decoded", make_valid_utf8(decode_udf(ids).cast("string")))


def _encode_and_verify(shared: Broadcast, texts: pa.Array) -> pa.Array:
    ids = shared.value.encode(texts)
    return arrays.struct_array(ids=ids, same=pc.equal(shared.value.decode(ids), texts))


def _is_unigram(processor: SentencePieceProcessor) -> bool:
    """Try n-best encoding, which only unigram models support; sentencepiece doesn't expose the model type."""
    try:
        return bool(processor.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False
