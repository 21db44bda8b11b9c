"""Boundary tests for reports, using small inputs and hand-computed expected results."""

import math

from pyspark.sql import functions as F

from skyledger.forecasting.baseline import evaluate_persistence_by_lead_time
from skyledger.forecasting.diagnostics import compute_feature_drift
from skyledger.operators.features import label_raw
from skyledger.operators.splits import Split
from skyledger.reports.coverage import reading_gaps
from skyledger.reports.delivery import (
    consumer_lag,
    ingest_delays,
    offset_rewinds,
    payload_key_drift,
)
from skyledger.reports.sensors import stuck_sensor_runs, temperature_spikes
from skyledger.schemas import COMMIT, LABEL_COLUMN, MESSAGE
from skyledger.sources.tables import create_local_df
from tests.builders import time_at, make_message_df, payload, make_raw_df
from tests.comparison import assert_same_rows


def make_commit_df(spark, *commits):
    return create_local_df(
        spark,
        [(index, *commit, time_at(0)) for index, commit in enumerate(commits)],
        COMMIT,
    )


def make_city_series(city, readings):
    return [(city, hour, temperature) for hour, temperature in readings.items()]


def test_consumer_lag_counts_messages_from_latest_committed_offset(spark):
    rows = [(0, 10, 1), (0, 20, 5), (0, 30, 3), (1, 7, 2)]
    messages_df = create_local_df(
        spark, [(*position, time_at(hour), None) for *position, hour in rows], MESSAGE
    )
    commits_df = make_commit_df(
        spark, ("a", 0, 31), ("a", 0, 20), ("b", 0, 21), ("b", 1, 8), ("b", 5, 0)
    )
    expected = [
        ("a", 0, 20, 2, time_at(3)),
        ("a", 1, None, 1, time_at(2)),
        ("b", 0, 21, 1, time_at(3)),
        ("b", 1, 8, 0, None),
    ]
    assert_same_rows(consumer_lag(messages_df, commits_df), expected)
    expected_new_group = [("c", 0, None, 3, time_at(1)), ("c", 1, None, 1, time_at(2))]
    assert_same_rows(
        consumer_lag(messages_df, commits_df, groups=["c"]), expected_new_group
    )


def test_offset_rewinds_are_detected_per_group_and_partition(spark):
    commits_df = make_commit_df(
        spark,
        ("a", 0, 9),
        ("a", 1, 2),
        ("b", 0, 3),
        ("a", 0, 9),
        ("a", 0, 4),
        ("a", 0, 6),
    )
    assert_same_rows(offset_rewinds(commits_df), [(4, "a", 0, 4, time_at(0), 9)])


def test_key_drift_reports_missing_and_unexpected_keys(spark):
    renamed_payload = payload().replace(b'"city"', b'"City"')
    messages_df = make_message_df(
        spark,
        payload(),
        renamed_payload,
        renamed_payload,
        payload(note={"inner": 1}),
        b"[1]",
    )
    expected = [
        ("missing", "city", 2),
        ("unexpected", "City", 2),
        ("unexpected", "note", 1),
    ]
    assert_same_rows(
        payload_key_drift(messages_df), [(time_at(0).date(), *row) for row in expected]
    )


def test_ingest_delays_use_first_arrivals_and_exact_percentiles(spark):
    rows = [
        ("Aster", hour, 1.0, hour + delay) for hour, delay in enumerate([-1, 0.5, 1, 2])
    ]
    raw_df = make_raw_df(spark, *rows, ("Aster", 1, 1.0, 90), ("Aster", 9, 1.0, None))
    assert_same_rows(ingest_delays(raw_df), [("Aster", 4, 1, 1800.0, 7200.0, 7200.0)])


def test_gap_requires_full_missing_clock_hour(spark):
    raw_df = make_raw_df(
        spark,
        *[("Aster", hour, None) for hour in (9, 10.75, 12, 12, 112)],
        ("Birch", 11, 1.0)
    )
    assert_same_rows(
        reading_gaps(raw_df),
        [
            ("Aster", time_at(10.75), time_at(12), 1),
            ("Aster", time_at(12), time_at(112), 99),
        ],
    )


def test_stuck_sensor_run_requires_four_readings_spanning_six_hours(spark):
    rows = [
        *make_city_series("Stuck", {-1: 4.0, 0: 5.0, 1: 5.0, 2: 5.0, 6: 5.0, 7: 5.1}),
        *make_city_series("Brief", {0: 5.0, 1: 5.0, 2: 5.0, 5.9: 5.0}),
        *make_city_series("Sparse", {0: 5.0, 6: 5.0, 12: 5.0}),
        *make_city_series("Broken", {0: 5.0, 3: 5.0, 4: None, 6: 5.0, 9: 5.0}),
    ]
    assert_same_rows(
        stuck_sensor_runs(make_raw_df(spark, *rows)),
        [("Stuck", time_at(0), time_at(6), 4, 5.0)],
    )


def test_spike_differs_by_over_eight_degrees_from_both_nearby_readings(spark):
    rows = [
        *make_city_series("Up", {0: 10.0, 3: 18.1, 4: None, 6: 10.0}),
        *make_city_series("Down", {0: 10.0, 1: 1.0, 2: 12.0}),
        *make_city_series("Eight", {0: 8.1, 1: 16.1, 2: 0.0}),
        *make_city_series("Slope", {0: 0.0, 1: 9.0, 2: 18.0}),
        *make_city_series("Far", {0: 0.0, 1: 20.0, 4.25: 0.0}),
    ]
    expected = [
        ("Up", time_at(3), 18.1, 10.0, 10.0),
        ("Down", time_at(1), 1.0, 10.0, 12.0),
    ]
    assert_same_rows(temperature_spikes(make_raw_df(spark, *rows)), expected)


def test_feature_drift_is_kolmogorov_smirnov_statistic(spark):
    temperatures = [1.0, 1.0, 2.0, 2.0, 3.0, 3.0, 4.0, 4.0, 3.0, 9.0, 9.0]
    split = Split.of(
        label_raw(
            make_raw_df(
                spark, *make_city_series("Aster", dict(enumerate(temperatures)))
            )
        )
    )
    drift_df = compute_feature_drift(split).where(
        F.col("column_name").isin("temperature_c", "humidity_pct", LABEL_COLUMN)
    )
    expected = [
        ("temperature_c", 2.5, 6.0, 0.5),
        ("humidity_pct", 50.0, 50.0, 0.0),
        (LABEL_COLUMN, 2.75, 9.0, 1.0),
    ]
    assert_same_rows(drift_df, expected)


def test_persistence_error_is_grouped_by_lead_time(spark):
    raw_df = make_raw_df(
        spark,
        *make_city_series("Aster", {0: 0.0, 1: 1.0, 2: 4.0, 5: 2.0, 6: None, 7: 9.0})
    )
    assert_same_rows(
        evaluate_persistence_by_lead_time(raw_df),
        [(1, 2, 2.0, math.sqrt(5)), (3, 1, 2.0, 2.0)],
    )
