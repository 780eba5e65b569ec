"""SimHash fingerprints and a multi-index Hamming search (Norouzi, Punjani and Fleet, CVPR 2012)."""

from dataclasses import dataclass
from itertools import combinations, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    bit_count,
    col,
    concat,
    explode,
    expr,
    getbit,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    transform,
)

_FINGERPRINT_BITS = 64


def simhash(features: Column) -> Column:
    """Compute the bitwise majority of an array of 64-bit hashes, counting every occurrence."""

    def append_bit(fingerprint: Column, bit: Column) -> Column:
        ones = size(
            F.filter(features, lambda feature: getbit(feature, bit).cast("boolean"))
        )
        return shiftleft(fingerprint, 1).bitwiseOR(
            (2 * ones > size(features)).cast("long")
        )

    return aggregate(
        sequence(lit(_FINGERPRINT_BITS - 1), lit(0)), lit(0).cast("long"), append_bit
    )


@dataclass(frozen=True)
class HammingSearch:
    """Finds all pairs of fingerprints within Hamming distance ``radius``.

    Fingerprints are split into ``blocks``. A matching pair differs by at most ``radius // blocks``
    bits in at least one block, so each block is indexed under every value within that distance.
    """

    radius: int = 17
    blocks: int = 6

    def __post_init__(self) -> None:
        if not 2 <= self.blocks <= _FINGERPRINT_BITS or self.radius < 0:
            raise ValueError(
                "there must be 2 to 64 blocks, and the radius cannot be negative"
            )

    def join(self, probes: DataFrame, indexed: DataFrame, join_key: str) -> DataFrame:
        """Join rows with equal ``join_key`` whose ``fingerprint`` values are within ``radius``.

        Each matching pair is returned once, with its Hamming ``distance``.
        """
        block_radius = self.radius // self.blocks
        index = indexed.withColumnRenamed("fingerprint", "listed")
        index = index.withColumn(
            "entry", explode(self._entries(col("listed"), block_radius))
        )
        probes = probes.withColumn(
            "entry", explode(self._entries(col("fingerprint"), 0))
        )

        difference = col("fingerprint").bitwiseXOR(col("listed"))
        block_matches = [
            bit_count(block) <= block_radius for block in self._blocks(difference)
        ]
        first_matching_block = array_position(array(*block_matches), True) - 1
        return (
            probes.join(index, [join_key, "entry"])
            .withColumn("distance", bit_count(difference))
            .filter(col("distance") <= self.radius)
            .filter(col("entry") % self.blocks == first_matching_block)
            .drop("entry", "fingerprint", "listed")
        )

    def _spans(self) -> list[tuple[int, int]]:
        return list(
            pairwise(
                _FINGERPRINT_BITS * block // self.blocks
                for block in range(self.blocks + 1)
            )
        )

    def _blocks(self, fingerprint: Column) -> list[Column]:
        return [
            shiftrightunsigned(fingerprint, low).bitwiseAND((1 << (high - low)) - 1)
            for low, high in self._spans()
        ]

    def _entries(self, fingerprint: Column, radius: int) -> Column:
        """Return all values within ``radius`` bits of each block, combined with the block index."""

        def get_neighbours(block_index: int, block: Column, width: int) -> Column:
            bit_flips = (
                bits
                for n in range(radius + 1)
                for bits in combinations(range(width), n)
            )
            masks = ", ".join(f"{sum(1 << bit for bit in bits)}L" for bits in bit_flips)
            return transform(
                expr(f"array({masks})"),
                lambda mask: block.bitwiseXOR(mask) * self.blocks + block_index,
            )

        widths = (high - low for low, high in self._spans())
        return concat(
            *map(get_neighbours, range(self.blocks), self._blocks(fingerprint), widths)
        )
