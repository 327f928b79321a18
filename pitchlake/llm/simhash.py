"""SimHash fingerprints and Hamming-distance search, using only built-in DataFrame functions.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (2002), and Norouzi,
Punjani and Fleet, "Fast search in Hamming space with multi-index hashing" (2012).
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass
from itertools import combinations, count, islice, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    explode,
    expr,
    shiftleft,
    shiftrightunsigned,
)

# The JVM does not JIT-compile very long methods, so each adder layer takes only a few new inputs and
# is followed by a single-row generator that forces Spark codegen to start a new method.
_INPUTS_PER_LAYER = 16
_CODEGEN_METHOD_SPLIT = "explode(array(0)) AS _once"


def with_fingerprint(windows: DataFrame, max_window_size: int) -> DataFrame:
    """Replace ``hashes`` with ``fingerprint``, the SimHash of the ``size`` hashes at offset ``start``.

    Each SimHash bit is a majority vote on that bit across the feature hashes. All 64 bits are
    counted in parallel by a carry-save adder tree, which reduces three words of the same weight to
    a sum of that weight and a carry. With 2^n - 1 inputs, the most significant carry is the
    majority. Smaller windows are padded with votes that cancel out.
    """
    passthrough_cols = [f"`{name}`" for name in windows.drop("hashes").columns]
    aliases = (f"_vote{i}" for i in count())
    max_weight = max_window_size.bit_length() - 1
    padding = ("0L", "-1L")
    inputs = (
        (
            f"if(size > {i}, coalesce(get(hashes, start + {i}), 0L), {padding[i % 2]})"
            if i < max_window_size
            else padding[i % 2]
        )
        for i in range(2 ** (max_weight + 1) - 1)
    )
    layer = {0: list(islice(inputs, _INPUTS_PER_LAYER))}
    while max_weight not in layer:
        aliased = {
            weight: {next(aliases): vote for vote in votes}
            for weight, votes in layer.items()
        }
        votes = [
            f"{vote} AS {name}"
            for exprs in aliased.values()
            for name, vote in exprs.items()
        ]
        windows = windows.selectExpr("hashes", *passthrough_cols, *votes).selectExpr(
            "*", _CODEGEN_METHOD_SPLIT
        )
        layer = _carry_save_add(
            {weight: list(exprs) for weight, exprs in aliased.items()}
        )
        layer[0] += islice(inputs, _INPUTS_PER_LAYER)
    return windows.selectExpr(
        *passthrough_cols, f"{layer[max_weight][0]} AS fingerprint"
    )


def _carry_save_add(layer: dict[int, list[str]]) -> dict[int, list[str]]:
    next_layer = defaultdict(list)
    for weight, votes in layer.items():
        for a, b, c in zip(votes[::3], votes[1::3], votes[2::3]):
            next_layer[weight].append(f"{a} ^ {b} ^ {c}")
            next_layer[weight + 1].append(f"({a} & {b}) | ({c} & ({a} ^ {b}))")
        next_layer[weight] += votes[len(votes) // 3 * 3 :]
    return dict(next_layer)


@dataclass(frozen=True)
class HammingIndex:
    """Generates join keys guaranteed to match all fingerprints within Hamming distance ``radius``.

    Two such fingerprints differ by at most ``radius // blocks`` bits in at least one block. One
    side of the join (either works) expands each block to all variants within that distance, while
    the other uses its blocks unchanged. Fewer blocks mean more variants but fewer false positives.
    """

    radius: int = 7
    blocks: int = 4

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= 64:
            raise ValueError("The number of blocks must be from 2 to 64.")

    def slots_each(self, *, varied: bool) -> int:
        """Return the number of rows that `with_slots` produces per input row."""
        return self.blocks * (len(self._flips()) if varied else 1)

    def with_slots(
        self, df: DataFrame, fingerprint: Column, table: Column, *, varied: bool
    ) -> DataFrame:
        """Explode each row into one ``slot`` join key per block, or per block variant if ``varied``.

        Keys with different ``table`` numbers never collide.
        """
        keys = []
        for block_idx, (offset, width) in enumerate(self._spans()):
            block = shiftrightunsigned(fingerprint, offset).bitwiseAND((1 << width) - 1)
            key_prefix = table.cast("bigint") * self.blocks + block_idx
            keys.append(shiftleft(key_prefix, self._widest).bitwiseOR(block))
        keyed_df = df.withColumn("slot", explode(array(*keys)))
        if not varied:
            return keyed_df
        flip_masks = ", ".join(f"{mask}L" for mask in self._flips())
        variants_df = keyed_df.withColumn(
            "_flip", expr(f"explode(array({flip_masks}))")
        )
        return variants_df.withColumn("slot", expr("slot ^ _flip")).drop("_flip")

    def within_radius(self, left: Column, right: Column) -> Column:
        """Check whether a candidate pair's exact Hamming distance is at most ``radius``."""
        return bit_count(left.bitwiseXOR(right)) <= self.radius

    @property
    def _widest(self) -> int:
        return -(-64 // self.blocks)

    def _spans(self) -> list[tuple[int, int]]:
        boundaries = (64 * i // self.blocks for i in range(self.blocks + 1))
        return [(low, high - low) for low, high in pairwise(boundaries)]

    def _flips(self) -> list[int]:
        return [
            sum(1 << bit for bit in bits)
            for num_flips in range(self.radius // self.blocks + 1)
            for bits in combinations(range(self._widest), num_flips)
        ]
