"""Tests for cleaning, labelling and train/test splitting against hand-computed results."""

import math

import pytest
from pyspark.sql import functions as F
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.features import label_raw
from skyledger.operators.splits import Split, SplitRule, assign_splits
from skyledger.schemas import LABEL_COLUMN, RAW, READING_KEY
from tests.builders import time_at, make_raw_df
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.fixture
def history(spark):
    return make_raw_df(
        spark,
        ("Aster", 22, 30.0, 22.1, 0),
        ("Aster", 22, 99.0, 22.2, 3),
        ("Aster", 23, 29.5, 23.1, 61),
        ("Aster", 24, 28.0, 30.5, 4),
        ("Aster", 29, None, 29.1, None),
        ("Aster", 30, 27.0, 30.1, 95),
        ("Birch", 22, 22.1, 22.1, 45),
        ("Birch", 23, 21.0, 23.1, 99),
        ("Alder", 22, 18.9, 22.1, 71),
    )


def test_cleaning_adds_descriptions_and_rolling_averages(history):
    assert_same_rows(
        clean_readings(history).select(
            *READING_KEY, "weather_description", "temp_rolling_avg_c"
        ),
        [
            ("Alder", time_at(22), "Slight snow fall", 18.9),
            ("Aster", time_at(22), "Clear sky", 30.0),
            ("Aster", time_at(23), "Slight rain", 29.75),
            ("Aster", time_at(24), "Unknown", 29.17),
            ("Aster", time_at(29), "Unknown", 28.75),
            ("Aster", time_at(30), "Thunderstorm", 27.5),
            ("Birch", time_at(22), "Fog", 22.1),
            ("Birch", time_at(23), "Thunderstorm with heavy hail", 21.55),
        ],
    )


def test_labels_do_not_skip_nulls_or_cross_cities(history):
    assert_same_rows(
        label_raw(history).select(*READING_KEY, LABEL_COLUMN),
        [
            ("Aster", time_at(22), 29.5),
            ("Aster", time_at(23), 28.0),
            ("Aster", time_at(29), 27.0),
            ("Birch", time_at(22), 21.0),
        ],
    )


@pytest.mark.parametrize(
    ("rule", "held_out"),
    [
        (SplitRule.POSITIONAL, ("Birch", time_at(22))),
        (SplitRule.CHRONOLOGICAL, ("Aster", time_at(29))),
    ],
)
def test_split_rule_holds_out_expected_rows(history, rule, held_out):
    split_df = assign_splits(label_raw(history), rule)
    assert_same_rows(split_df.where("split = 'test'").select(*READING_KEY), [held_out])


def test_deduplication_tie_breaking(spark):
    raw_df = make_raw_df(
        spark,
        *[("tie", 0, value, 1) for value in (math.nan, 7.0, 5.0)],
        *[("tie with null", 0, value, 1) for value in (5.0, None)],
        *[
            ("unstamped", 0, value, ingested_hour)
            for value, ingested_hour in ((5.0, 1), (99.0, None))
        ],
    )
    expected = [("tie", 5.0), ("tie with null", None), ("unstamped", 99.0)]
    assert_same_rows(clean_readings(raw_df).select("city", "temperature_c"), expected)


def test_null_timestamp_sorts_first_for_averages_and_last_for_labels(spark):
    raw_df = make_raw_df(
        spark, ("Aster", None, 1.0), ("Aster", 0, 3.0), (None, 0, 5.0), (None, 1, 7.0)
    )
    means = [
        ("Aster", None, 1.0),
        ("Aster", time_at(0), 2.0),
        (None, time_at(0), 5.0),
        (None, time_at(1), 6.0),
    ]
    assert_same_rows(
        clean_readings(raw_df).select(*READING_KEY, "temp_rolling_avg_c"), means
    )
    assert_same_rows(
        label_raw(raw_df).select(*READING_KEY, LABEL_COLUMN),
        [("Aster", time_at(0), 1.0)],
    )


def test_cleaning_ignores_row_order_and_duplicates_and_is_idempotent(odd):
    cleaned_df = clean_readings(odd.raw())
    assert_same_rows(
        clean_readings(odd.raw().union(odd.raw()).repartition(5, F.rand(1))), cleaned_df
    )
    assert_same_rows(clean_readings(cleaned_df.select(*RAW.names)), cleaned_df)


@pytest.mark.parametrize("rule", SplitRule)
def test_sort_free_split_matches_assign_splits(odd, rule, at_either_size):
    split = Split.of(label_raw(odd.raw()), rule)
    columns = *READING_KEY, "split", "complete"
    assert_same_rows(
        split.rows.select(*columns), assign_splits(split.rows, rule).select(*columns)
    )


def test_cleaning_and_labelling_use_one_shuffle_and_no_python_udfs(small):
    for result_df in (clean_readings(small.raw()), label_raw(small.raw())):
        plan = get_physical_plan(result_df)
        assert plan.count("Exchange") == 1
        assert "Python" not in plan
