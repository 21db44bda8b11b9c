"""Bloom filter for pre-filtering a large table by a set of keys without shuffling it."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.layout import get_broadcast_threshold

# Memory used by each 64-bit word in a broadcast hash table.
_WORD_BYTES = 64


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter on the ``key`` of ``rows``, stored as a table always small enough to broadcast.

    There are no false negatives, and the false positive rate grows as the filter fills up.
    ``part`` is a partition expression with ``parts`` distinct values, and must be determined by the
    key. Each partition has its own range of bits, so a day with many keys does not raise the false
    positive rate of other days. Key matching is null-safe.
    """

    rows: DataFrame
    key: Sequence[str]
    part: Column | None = None
    parts: int = 1

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key might be in the filter."""
        return self.marked(df, "_passes").where("_passes").drop("_passes")

    def held_back(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key is definitely not in the filter."""
        return self.marked(df, "_passes").where("NOT _passes").drop("_passes")

    def marked(self, df: DataFrame, flag_column: str) -> DataFrame:
        """Add a boolean ``flag_column`` indicating whether each row's key might be in the filter."""
        words_per_part = max(
            1,
            get_broadcast_threshold(df.sparkSession)
            // _WORD_BYTES
            // max(1, self.parts),
        )
        key_hash = F.xxhash64(*self.key)
        part_hash = F.lit(0) if self.part is None else F.hash(self.part)
        word_id = part_hash.cast("long") * words_per_part + F.pmod(
            F.shiftright(key_hash, 12), F.lit(words_per_part)
        )
        first_bit, second_bit = (
            F.call_function(
                "shiftleft", F.lit(1).cast("long"), hash_bits.bitwiseAND(63).cast("int")
            )
            for hash_bits in (key_hash, F.shiftright(key_hash, 6))
        )
        mask = first_bit.bitwiseOR(second_bit)
        words = self.rows.groupBy(word_id.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        joined = df.join(F.broadcast(words), word_id == F.col("_word"), "left")
        might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        return joined.select(*df.columns, might_contain.alias(flag_column))
