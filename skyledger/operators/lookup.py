"""Lookup joins that handle key skew on the large side."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from skyledger.operators.keyed import join_on_key
from skyledger.operators.layout import (
    get_broadcast_threshold,
    find_skewed_keys,
    get_rows_per_slice,
)
from skyledger.sources.scratch import materialize

# Hash table overhead per row, excluding field data.
_ROW_OVERHEAD_BYTES = 64
_VARIABLE_SIZE_TYPES = StringType | BinaryType | ArrayType | MapType | StructType


@dataclass(frozen=True)
class LookupTable:
    """A materialized table of any size with one or a few rows per ``key``. Joins are null-safe.

    The table is broadcast if its measured size is within the broadcast threshold. Otherwise both
    sides are shuffled, and skewed keys are salted to spread their rows across tasks.
    """

    rows: DataFrame
    key: Sequence[str]

    @classmethod
    def of(cls, df: DataFrame, key: Sequence[str]) -> Self:
        """Create a lookup table from ``df``, materializing it so that it is computed only once."""
        return cls(materialize(df), key)

    @classmethod
    def of_keys(cls, df: DataFrame, key: Sequence[str]) -> Self:
        """Create a lookup table from the distinct keys of ``df``."""
        return cls.of(df.select(*key).distinct(), key)

    def matching(self, df: DataFrame) -> DataFrame:
        """Return the rows of ``df`` whose key exists in the lookup table."""
        return self.join(df, "left_semi")

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` to the lookup table. ``how`` must be an inner or left (outer, semi, anti) join."""
        if self.is_small:
            return join_on_key(df, F.broadcast(self.rows), self.key, how)
        return self._salted_join(df, how)

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self._bytes <= get_broadcast_threshold(self.rows.sparkSession)

    @cached_property
    def _bytes(self) -> int:
        """The estimated in-memory size, which can be many times the compressed size on disk."""
        variable_sizes = [
            F.zeroifnull(F.octet_length(F.col(field.name).cast("string")))
            for field in self.rows.schema
            if isinstance(field.dataType, _VARIABLE_SIZE_TYPES)
        ]
        row_bytes = sum(
            variable_sizes, F.lit(_ROW_OVERHEAD_BYTES + 8 * len(self.rows.columns))
        )
        return self.rows.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        salt_count = F.ceil(F.col("count") / get_rows_per_slice(df.sparkSession)).alias(
            "_parts"
        )
        skewed_keys = materialize(
            find_skewed_keys(df, self.key).select(*self.key, salt_count)
        )

        def with_salt_count(side: DataFrame) -> DataFrame:
            return join_on_key(side, F.broadcast(skewed_keys), self.key, "left").fillna(
                {"_parts": 1}
            )

        row_salt = F.pmod(F.xxhash64(*df.columns), F.col("_parts"))
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_parts") - 1))
        salted = with_salt_count(df).withColumn("_salt", row_salt).drop("_parts")
        replicated = (
            with_salt_count(self.rows).withColumn("_salt", all_salts).drop("_parts")
        )
        return join_on_key(
            salted, replicated.hint("merge"), [*self.key, "_salt"], how
        ).drop("_salt")
