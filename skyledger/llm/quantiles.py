"""Mergeable quantile sketches stored as plain DataFrames.

A sketch counts values in buckets that grow geometrically (Masson, Rim and Lee, "DDSketch", 2019).
Merging sums the counts, so the result is independent of row order and partitioning, and sketches
of different days or sources can be stored and merged later.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01
# Values at or below this threshold are treated as zero.
MIN_VALUE = 1e-6

_GAMMA = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)
_ZERO_BUCKET = math.floor(math.log(MIN_VALUE, _GAMMA))


def build_sketch(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``count`` of non-negative values per key and ``bucket``, ignoring nulls."""
    positive_bucket = F.when(
        F.col(value_col) > MIN_VALUE, F.ceil(F.log(_GAMMA, value_col))
    )
    bucket = positive_bucket.otherwise(_ZERO_BUCKET).alias("bucket")
    return df.where(F.col(value_col).isNotNull()).groupBy(*key_cols, bucket).count()


def merge(sketches: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge sketches into one per key, equivalent to sketching all the underlying values."""
    return sketches.groupBy(*key_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, key_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return the value ``count`` and named quantiles per key, accurate to ``RELATIVE_ERROR``."""
    key_window = Window.partitionBy(*key_cols)
    cumulative = sketches.withColumns(
        {
            "_reached": F.sum("count").over(key_window.orderBy("bucket")),
            "_total": F.sum("count").over(key_window),
        }
    )
    bucket_midpoint = 2 * F.pow(F.lit(_GAMMA), "bucket") / (_GAMMA + 1)
    bucket_value = F.when(F.col("bucket") > _ZERO_BUCKET, bucket_midpoint).otherwise(
        0.0
    )
    quantile_exprs = [
        F.min(
            F.when(F.col("_reached") >= probability * F.col("_total"), bucket_value)
        ).alias(name)
        for name, probability in probabilities.items()
    ]
    return cumulative.groupBy(*key_cols).agg(
        F.sum("count").alias("count"), *quantile_exprs
    )
