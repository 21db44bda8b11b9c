"""Tests for looking up a row by its position in sort order."""

from pyspark.sql import functions as F

from skyledger.operators.ranking import RankIndex
from skyledger.sources.scratch import materialize
from tests.execution import executed_plans


def test_position_lookup_pushes_down_range_filter(spark):
    value = F.when(F.col("id") < 95, F.col("id") / 7)
    df = materialize(spark.range(100).withColumn("value", value))
    rank_index = RankIndex(df, ["value", "id"], F.floor("value"))
    with executed_plans(spark) as plans:
        rank_index.values_at(16)
    assert any("GreaterThanOrEqual(value,2.0)" in plan for plan in plans)
    for position in (14, 16, 20, 94, 97):
        assert df.where(rank_index.is_before(position)).count() == position


def test_string_buckets_are_counted_without_sort_aggregate(spark):
    df = materialize(spark.range(100).select(F.col("id").cast("string").alias("name")))
    with executed_plans(spark) as plans:
        rank_index = RankIndex(df, ["name"], F.substring("name", 1, 1))
    assert not any("SortAggregate" in plan for plan in plans)
    assert df.where(rank_index.is_before(37)).count() == 37
