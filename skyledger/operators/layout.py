"""Partition sizing, skew detection and broadcast thresholds."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SKEW_THRESHOLD_SETTING = "spark.skyledger.heavyRows"
DEFAULT_SKEW_THRESHOLD = 100_000
BROADCAST_BYTES_SETTING = "spark.skyledger.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024

# Any key outside the largest 10,000 has less than 1/10,000 of the rows and needs no splitting.
MAX_SKEWED_KEYS = 10_000
# Spark's default bypass-merge threshold: shuffle writes up to this many partitions don't sort or spill.
_MAX_BYPASS_MERGE_TASKS = 200


def heavy_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is considered skewed and is split across tasks."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, str(DEFAULT_SKEW_THRESHOLD)))


def get_rows_per_slice(spark: SparkSession) -> int:
    """Return the target slice size for skewed keys, kept small so slices hash evenly across tasks."""
    return math.ceil(heavy_rows(spark) / 4)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum in-memory size of a broadcast table, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def find_skewed_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the skewed keys and their row ``count``, limited to the largest ``MAX_SKEWED_KEYS``."""
    skewed_counts = (
        df.groupBy(*key).count().where(F.col("count") > heavy_rows(df.sparkSession))
    )
    return skewed_counts.orderBy(F.desc("count")).limit(MAX_SKEWED_KEYS)


def compute_task_count(
    spark: SparkSession, num_rows: int, min_rows: int, max_rows: int
) -> int:
    """Return one task per core, adjusted to give each task between ``min_rows`` and ``max_rows`` rows."""
    parallelism = min(
        spark.sparkContext.defaultParallelism, math.ceil(num_rows / min_rows)
    )
    return max(1, parallelism, math.ceil(num_rows / max_rows))


def compute_sort_task_count(spark: SparkSession, num_rows: int) -> int | None:
    """Return the task count to sort narrow rows in memory, or None if the session default is enough."""
    target_rows = 5 * heavy_rows(spark)
    max_rows = 40 * heavy_rows(spark)
    tasks = max(
        min(math.ceil(num_rows / target_rows), _MAX_BYPASS_MERGE_TASKS),
        math.ceil(num_rows / max_rows),
    )
    return (
        tasks if tasks > int(spark.conf.get("spark.sql.shuffle.partitions")) else None
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a batch input that would leave most cores idle. Large inputs have enough splits.

    Spark sizes input splits by compressed bytes, which underestimates the work for repetitive JSON.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or not 0 < 2 * df.rdd.getNumPartitions() < cores:
        return df
    return df.repartition(cores)
