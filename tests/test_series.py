"""Check sliced windows, salted joins and global ranks against their plain Spark equivalents."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from skyledger.operators.keyed import join_on_key
from skyledger.operators.layout import heavy_rows
from skyledger.operators.lookup import LookupTable
from skyledger.operators.ranking import RankIndex, add_global_row_number
from skyledger.operators.series import SLICE_COLUMN, RunningAggregate, KeyedSeries
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def rows(spark):
    """Return two skewed keys (one null), a sparse skewed key that skips slices, and small keys."""
    return spark.range(1200).selectExpr(
        """CASE WHEN id % 2 = 0 THEN 'heavy' WHEN id % 6 = 1 THEN NULL
            WHEN id % 30 = 3 THEN 'sparse' ELSE string(id % 100) END AS key""",
        "IF(id IN (0, 1, 3), NULL, id * id) AS place",
        "IF(id % 7 = 0, NULL, hash(id) % 100) AS value",
        "id % 3 AS lane",
    )


def max_slice_size(series: KeyedSeries) -> int:
    return series.rows.groupBy(*series.slice_key).count().agg(F.max("count")).first()[0]


def test_slices_do_not_exceed_skew_threshold(rows, as_if_huge):
    series = KeyedSeries.of(rows, "key", "place")
    skewed_keys_df = series.rows.where(series.is_heavy).select("key").distinct()
    assert_same_rows(skewed_keys_df, [("heavy",), ("sparse",), (None,)])
    assert max_slice_size(series) <= heavy_rows(rows.sparkSession)
    assert series.in_crowd is None


@pytest.mark.parametrize("place", [400, None])
def test_large_duplicate_group_is_detected_and_deduplicated(
    spark, rows, as_if_huge, place
):
    duplicates_df = spark.range(600).select(
        F.lit("heavy"), F.lit(place), F.col("id") - 1000, F.lit(0)
    )
    series = KeyedSeries.of(rows.union(duplicates_df), "key", "place")
    deduplicated = series.first_copies([F.asc_nulls_last("value")])
    assert series.rows.where(series.in_crowd).count() >= 600
    assert deduplicated.rows.count() == rows.count()
    assert deduplicated.rows.agg(F.min("value")).first()[0] == -1000


@pytest.mark.parametrize(("reach", "within"), [(1, []), (3, []), (2, ["lane"])])
def test_window_frames_span_slice_boundaries(rows, as_if_huge, reach, within):
    def add_window_columns(df, window):
        ordered_window = window.orderBy("place")
        frame_values = F.collect_list("value").over(
            ordered_window.rowsBetween(-reach, reach)
        )
        return df.withColumns(
            {
                "around": frame_values,
                "ahead": F.lead("place", reach).over(ordered_window),
            }
        )

    sliced = KeyedSeries.of(rows, "key", "place").with_neighbours(
        add_window_columns, reach, within
    )
    assert_same_rows(
        sliced.rows.drop(SLICE_COLUMN),
        add_window_columns(rows, Window.partitionBy("key", *within)),
    )


def test_running_aggregates_span_slice_boundaries_and_include_ties(rows, as_if_huge):
    tied_df = rows.withColumn("place", F.floor(F.sqrt("place") / 10))
    aggregates = {
        "sum": RunningAggregate.sum("value"),
        "min": RunningAggregate.min("value"),
        "rest": RunningAggregate.sum("value", backwards=True),
        "max": RunningAggregate.max("value", backwards=True),
    }
    key_window = Window.partitionBy("key")
    asc_window = key_window.orderBy("place")
    desc_window = key_window.orderBy(F.desc("place"))
    expected = tied_df.select(
        "*",
        F.sum("value").over(asc_window),
        F.min("value").over(asc_window),
        F.sum("value").over(desc_window),
        F.max("value").over(desc_window),
    )
    sliced = KeyedSeries.of(tied_df, "key", "place").with_running(aggregates)
    assert_same_rows(sliced.rows.drop(SLICE_COLUMN), expected)


def test_totals_aggregate_over_all_slices_of_key(rows, as_if_huge):
    sliced = KeyedSeries.of(rows, "key", "place").with_totals(
        {"spread": F.stddev("value")}
    )
    expected = rows.select("*", F.stddev("value").over(Window.partitionBy("key")))
    assert_same_rows(sliced.rows.drop(SLICE_COLUMN), expected)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_matches_plain_join(rows, at_either_size, how):
    lookup_df = (
        rows.where("key IS NULL OR key NOT IN ('sparse', '5')").groupBy("key").count()
    )
    joined_df = LookupTable.of(lookup_df, ["key"]).join(rows, how)
    assert_same_rows(joined_df, join_on_key(rows, lookup_df, ["key"], how))


def test_large_lookup_is_salted_instead_of_broadcast(rows, as_if_huge):
    joined_df = LookupTable.of_keys(rows, ["key"]).join(rows)
    assert re.search(r"SortMergeJoin .*_salt", get_physical_plan(joined_df))


def test_row_numbers_and_rank_cutoffs_match_global_window(rows, at_either_size):
    sort_columns = ["key", "place"]
    position = (
        F.row_number().over(Window.orderBy(*map(F.asc_nulls_last, sort_columns))) - 1
    )
    expected = rows.select(position.alias("position"), "*")
    numbered_df, count = add_global_row_number(rows, sort_columns)
    assert count == 1200
    assert_same_rows(numbered_df, expected)

    rank_index = RankIndex(numbered_df, sort_columns, F.substring("key", 1, 1))
    for cutoff in (0, 1, 500, 958, 1000, 1199, 1200):
        preceding_df = numbered_df.where(rank_index.is_before(cutoff)).select(
            "position"
        )
        assert sorted(row.position for row in preceding_df.collect()) == list(
            range(cutoff)
        )


def test_row_numbers_are_contiguous_across_files_of_large_sort(spark):
    df = spark.range(600_000).selectExpr(
        "id DIV 200000 AS third", "id", "uuid() AS ballast"
    )
    numbered_df, _ = add_global_row_number(df.repartition(3), ["third", "id"])
    assert len(numbered_df.inputFiles()) > 3
    assert numbered_df.where("position <> id").isEmpty()


def test_empty_input(rows):
    empty_df = rows.limit(0)
    assert add_global_row_number(empty_df, ["key"])[1] == 0
    assert RankIndex(empty_df, ["key"], F.col("key")).count == 0
    assert not KeyedSeries.of(empty_df, "key", "place").is_sliced
