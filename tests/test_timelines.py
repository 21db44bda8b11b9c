"""Boundary tests for features based on event time or ingestion order."""

import random
from statistics import fmean

from skyledger.operators.as_known import point_in_time_rolling_mean
from skyledger.operators.timelines import (
    add_horizon_labels,
    resample_hourly,
    compute_trailing_day_stats,
)
from skyledger.schemas import READING_KEY
from tests.builders import time_at, make_raw_df
from tests.comparison import assert_same_rows

MICROSECOND_IN_HOURS = 1 / 3_600_000_000


def test_point_in_time_rolling_mean_has_unbounded_lookback(spark, at_either_size):
    rng, hours = random.Random(4), range(120)
    ingest_hours_by_city = {
        "in order": list(hours),
        "backfilled": [-hour for hour in hours],
        "backfilled after the first two": [-999, -999, *(-hour for hour in hours[2:])],
        "from both ends": [-abs(hour - 60) for hour in hours],
        "from the middle": [abs(hour - 60) for hour in hours],
        "in shuffled blocks": [
            block for block in rng.sample(range(12), 12) for _ in range(10)
        ],
        "at random": [rng.randrange(40) for _ in hours],
    }
    values = [float(rng.randrange(1000)) for _ in hours]
    rows, expected = [], []
    for city, ingest_hours in ingest_hours_by_city.items():
        for hour in hours:
            known_values = [
                values[i]
                for i in range(hour + 1)
                if ingest_hours[i] <= ingest_hours[hour]
            ]
            rows.append((city, hour, values[hour], ingest_hours[hour]))
            expected.append((city, time_at(hour), round(fmean(known_values[-3:]), 2)))
    result_df = point_in_time_rolling_mean(make_raw_df(spark, *rows))
    assert_same_rows(result_df.select(*READING_KEY, "known_avg_c"), expected)


def test_trailing_day_window_excludes_reading_exactly_24_hours_old(spark):
    raw_df = make_raw_df(
        spark,
        ("Aster", 0, 1.0),
        ("Aster", MICROSECOND_IN_HOURS, 2.0),
        ("Aster", 24, 4.0),
    )
    assert compute_trailing_day_stats(raw_df).orderBy("observed_at").tail(1)[0][2:] == (
        2,
        3.0,
        2.0,
        4.0,
    )


def test_resample_hourly_interpolates_gaps_of_at_most_six_hours(spark):
    raw_df = make_raw_df(
        spark,
        ("Aster", 0, 0.0),
        ("Aster", 6, 12.0),
        ("Aster", 12 + MICROSECOND_IN_HOURS, 5.0),
    )
    expected = [("Aster", time_at(hour), 2.0 * hour, 0 < hour < 6) for hour in range(7)]
    assert_same_rows(resample_hourly(raw_df), expected)


def test_horizon_label_uses_earlier_of_two_equidistant_readings(spark):
    later_readings = [
        (0.5, 2.0),
        (1, None),
        (1.5, 3.0),
        (6.5, 4.0),
        (24.5 + MICROSECOND_IN_HOURS, 5.0),
    ]
    raw_df = make_raw_df(
        spark, ("Aster", 0, 1.0), *(("Aster", *reading) for reading in later_readings)
    )
    assert add_horizon_labels(raw_df).orderBy("observed_at").first()[2:] == (
        1.0,
        2.0,
        4.0,
        None,
    )
