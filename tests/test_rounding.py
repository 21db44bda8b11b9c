"""Check arithmetic rounding against decimal rounding."""

import math

from pyspark.sql import functions as F

from skyledger.functions.measures import round_column, round_measure


def test_arithmetic_rounding_matches_decimal_rounding_exactly(spark):
    row_id = F.col("id")
    random_value = (F.rand(0) - 0.5) * F.pow(F.lit(10), row_id % 25)
    edge_cases = map(
        F.lit, (None, math.nan, math.inf, -math.inf, -0.0, 1.7e308, 5e-324)
    )
    tie_cases = row_id / 1000, row_id * 0.005, 9e9 + row_id / 200
    values = F.array(row_id / 30, random_value, *tie_cases, *edge_cases)
    df = spark.range(-20_000, 20_000).select(F.explode(values).alias("value"))
    actual = round_column("value")
    expected = round_measure(F.col("value"))
    assert (
        df.where(~actual.cast("string").eqNullSafe(expected.cast("string"))).collect()
        == []
    )
