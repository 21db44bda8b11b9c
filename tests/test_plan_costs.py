"""Scan and shuffle costs of query plans that are prone to performance regressions."""

import random

from skyledger.operators.cleaning import get_changes_since, preview_cleaned
from skyledger.reports.systems import rain_systems
from skyledger.schemas import LOCATION
from skyledger.sources.tables import create_local_df
from tests.builders import make_raw_df
from tests.comparison import assert_same_rows, get_physical_plan
from tests.execution import executed_plans, count_rows_read_and_shuffled


def test_preview_shuffles_small_fraction_of_table(spark, small):
    _, shuffled_rows = count_rows_read_and_shuffled(
        spark, lambda: preview_cleaned(small.raw(), 2).collect()
    )
    assert shuffled_rows < small.raw().count() / 5


def test_changes_for_skewed_city_scan_input_only_twice(odd, as_if_huge):
    plan = get_physical_plan(get_changes_since(odd.raw(), "2024-03-25 00:00"))
    assert plan.count("FileScan") == 2
    assert plan.count("Exchange") <= 3


def test_nearby_dense_clusters_are_compared_with_salted_join(spark, as_if_huge):
    rng = random.Random(0)
    clustered_cities = [
        (f"{longitude}-{n}", rng.random() / 99, longitude + rng.random() / 99)
        for longitude in (0, 0.24)
        for n in range(300)
    ]
    # Only "Bridge" is within 25 km of both clusters, and it is wet only in the later hour.
    locations_df = create_local_df(
        spark, [*clustered_cities, ("Bridge", 0.005, 0.2)], LOCATION
    )
    wet_rows = [
        (city, hour, 1.0, 0, 61) for city, *_ in clustered_cities for hour in (0, 9)
    ]
    with executed_plans(spark) as plans:
        systems_df = rain_systems(
            make_raw_df(spark, *wet_rows, ("Bridge", 9, 1.0, 0, 61)), locations_df
        )
    assert_same_rows(systems_df.select("cities"), [(300,), (300,), (601,)])
    assert any("_salt" in plan and "sites" in plan for plan in plans)
