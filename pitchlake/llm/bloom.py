"""Exact set membership without a join, using a Bloom filter cascade and only DataFrame functions.

Based on Larisch et al., "CRLite" (2017). The first level stores the member keys. The second stores
the first level's false positives from the universe, the third stores the members that match the
second, and so on until a level has no false positives. A key is a member if it matches an odd
number of levels before the first miss. The result is exact for all members and all universe keys.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    expr,
    forall,
    from_json,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    xxhash64,
)

from pitchlake.llm.frames import materialize_and_count
from pitchlake.workspace import release_staged

MAX_CASCADE_BYTES = 16 << 20

_LATER_LEVEL_HASHES = 4


class CascadeTooLarge(ValueError):
    """Raised when the filters would be too large to send to executors with the tasks."""


@dataclass(frozen=True)
class BloomFilter:
    """A bit array, stored as 64-bit words, in which each key sets ``hashes`` bits."""

    words: list[int]
    hashes: int
    seed: int

    @classmethod
    def of(
        cls, keys_df: DataFrame, num_words: int, num_hashes: int, seed: int
    ) -> BloomFilter:
        """Build a filter of ``num_words`` 64-bit words from the ``key`` column."""
        bloom_filter = cls([0] * num_words, num_hashes, seed)
        words_df = (
            keys_df.select("key", explode(bloom_filter._numbers()).alias("number"))
            .select(bloom_filter._bit(col("key"), col("number")).alias("bit"))
            .groupBy(expr("bit div 64 AS word"))
            .agg(expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        )
        for word_index, bits in words_df.collect():
            bloom_filter.words[word_index] = bits
        return bloom_filter

    def accepts(self, key: Column) -> Column:
        """Return whether the filter might contain the key. There are no false negatives."""
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(hash_index: Column) -> Column:
            bit = self._bit(key, hash_index)
            return getbit(words[shiftright(bit, 6)], (bit % 64).cast("int")) == 1

        return forall(self._numbers(), is_bit_set)

    def _numbers(self) -> Column:
        return sequence(lit(1), lit(self.hashes))

    def _bit(self, key: Column, hash_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed), hash_index, key), lit(64 * len(self.words))
        )


@dataclass(frozen=True)
class BloomCascade:
    """A sequence of Bloom filters that alternate between member keys and false positives."""

    levels: tuple[BloomFilter, ...]

    @classmethod
    def of(
        cls,
        members_df: DataFrame,
        universe_df: DataFrame,
        max_bytes: int = MAX_CASCADE_BYTES,
    ) -> BloomCascade:
        """Build the cascade from the ``key`` column of both inputs, ignoring nulls and duplicates.

        The universe is scanned twice and never shuffled. The cascade uses about
        1.44 * (log2(universe / members) + 5) bits per member: three million members in a universe
        of a trillion keys need 13 MB. Raises `CascadeTooLarge` before building a level that would
        make the total size exceed ``max_bytes``.
        """
        include_df, num_keys = materialize_and_count(
            members_df.select("key").dropna().distinct()
        )
        exclude_df = universe_df.select("key").dropna()
        universe_size = exclude_df.agg(approx_count_distinct("key")).first()[0]
        num_hashes = max(
            _LATER_LEVEL_HASHES,
            math.ceil(math.log2((universe_size + 1) / (num_keys + 1))),
        )
        levels: list[BloomFilter] = []
        while num_keys:
            num_words = math.ceil(num_keys * num_hashes / math.log(2) / 64)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                release_staged(include_df, exclude_df)
                raise CascadeTooLarge(
                    f"The cascade needs more than max_bytes={max_bytes}."
                )
            levels.append(
                BloomFilter.of(include_df, num_words, num_hashes, seed=len(levels))
            )
            matched_df = exclude_df.filter(levels[-1].accepts(col("key"))).distinct()
            false_positives_df, num_keys = materialize_and_count(
                matched_df.exceptAll(include_df)
            )
            release_staged(exclude_df)
            include_df, exclude_df, num_hashes = (
                false_positives_df,
                include_df,
                _LATER_LEVEL_HASHES,
            )
        release_staged(include_df, exclude_df)
        return cls(tuple(levels))

    def contains(self, key: Column) -> Column:
        """Return whether a key from the universe is a member of the set."""
        is_member = lit(False)
        for level in reversed(self.levels):
            is_member = level.accepts(key) & ~is_member
        return key.isNotNull() & is_member
