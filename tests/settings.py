"""Spark session overrides that force small test inputs through the large-data code paths."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from skyledger.operators.layout import BROADCAST_BYTES_SETTING, SKEW_THRESHOLD_SETTING


@contextmanager
def treated_as_huge(spark: SparkSession) -> Iterator[None]:
    """Temporarily lower the skew threshold to 25 rows per key and disable lookup broadcasts."""
    overrides = {SKEW_THRESHOLD_SETTING: "25", BROADCAST_BYTES_SETTING: "0"}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)
