"""Check approximations against exact results, and iterative statistics against Python loops."""

import statistics
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.forecasting.clusters import PROFILE_COLUMNS, cluster_cities_by_climate
from skyledger.forecasting.diagnostics import approx_split_cutoff
from skyledger.operators.features import label_raw
from skyledger.reports.limits import robust_city_limits
from skyledger.reports.quality import approx_distinct_counts, raw_preview
from skyledger.reports.weather import QUANTILES, approx_city_quantiles
from skyledger.schemas import READING_KEY
from tests.builders import make_raw_df
from tests.comparison import assert_same_rows, connect_duckdb, query_reference_rows

SORTED_TEMPERATURES_SQL = """
    SELECT city, list(temperature_c ORDER BY temperature_c) FROM it
    WHERE temperature_c IS NOT NULL GROUP BY city
"""


def is_within_rank_tolerance(sorted_values, value, quantile, tolerance):
    """Return whether ``value`` occurs within a relative rank ``tolerance`` of ``quantile``."""
    ranks = [rank for rank, x in enumerate(sorted_values, start=1) if x == value]
    return any(
        abs(rank - quantile * len(sorted_values)) <= tolerance * len(sorted_values) + 1
        for rank in ranks
    )


def test_city_limits_match_reference_sigma_clipping(odd, at_either_size):
    expected = []
    for city, values in query_reference_rows(
        odd.folder, "readings", SORTED_TEMPERATURES_SQL
    ):
        retained, iterations = values, 0
        while len(values) >= 10:
            mean, max_deviation = statistics.fmean(retained), 3 * statistics.stdev(
                retained
            )
            inliers = [
                value for value in retained if abs(value - mean) <= max_deviation
            ]
            if inliers == retained:
                counts = len(retained), len(values) - len(retained), iterations
                expected.append(
                    (city, *counts, mean - max_deviation, mean + max_deviation)
                )
                break
            retained, iterations = inliers, iterations + 1
    assert max(row[3] for row in expected) >= 2
    assert_same_rows(robust_city_limits(odd.raw()), expected)


def test_sigma_clipping_terminates_when_all_values_are_equal(spark):
    raw_df = make_raw_df(
        spark, *[("Aster", hour, 0.1) for hour in range(30)], ("Aster", 99, 50.0)
    )
    assert_same_rows(robust_city_limits(raw_df), [("Aster", 30, 1, 1, 0.1, 0.1)])


def test_approx_quantiles_are_within_rank_tolerance(odd, as_if_huge):
    values_by_city = dict(
        query_reference_rows(odd.folder, "readings", SORTED_TEMPERATURES_SQL)
    )
    estimates = approx_city_quantiles(odd.raw()).collect()
    assert {row.city: row.temperatures for row in estimates} == {
        city: len(values) for city, values in values_by_city.items()
    }
    for row in estimates:
        assert all(
            is_within_rank_tolerance(values_by_city[row.city], row[name], q, 0.01)
            for name, q in QUANTILES.items()
        )


def test_small_distinct_counts_are_exact(odd):
    expected = connect_duckdb(odd.folder).sql("""
        SELECT period, start, count(*), count(DISTINCT city), count(DISTINCT (city, observed_at))
        FROM (
            SELECT *, unnest(['day', 'week', 'all']) AS period,
                unnest([ingested_at::DATE, date_trunc('week', ingested_at)::DATE, NULL]) AS start
            FROM raw_observations
        )
        WHERE city IS NOT NULL AND observed_at IS NOT NULL AND ingested_at IS NOT NULL
        GROUP BY ALL
    """)
    assert_same_rows(approx_distinct_counts(odd.raw()), expected.fetchall())


def test_large_distinct_counts_are_within_tolerance_and_ignore_duplicates(small):
    suffix = F.explode(F.sequence(F.lit(1), F.lit(30)))
    raw_df = (
        small.raw()
        .dropna()
        .withColumn("n", suffix)
        .withColumn("city", F.concat("city", "n"))
    )
    base_counts, duplicated_counts = (
        approx_distinct_counts(df).where("period = 'all'").first()
        for df in (raw_df, raw_df.union(raw_df).repartition(3))
    )
    assert base_counts.readings == pytest.approx(
        raw_df.select(*READING_KEY).distinct().count(), rel=0.03
    )
    assert duplicated_counts[2:] == (
        2 * base_counts.row_count,
        base_counts.cities,
        base_counts.readings,
    )


def test_split_cutoff_is_at_80th_percentile(small):
    query = "SELECT observed_at FROM it WHERE observed_at IS NOT NULL ORDER BY 1"
    timestamps = [
        ts for (ts,) in query_reference_rows(small.folder, "build_features", query)
    ]
    labelled_df = label_raw(small.raw())
    total, cutoff, train_rows, test_rows = approx_split_cutoff(labelled_df).first()
    assert is_within_rank_tolerance(timestamps, cutoff, 0.8, 0.001)
    assert (total, train_rows) == (
        len(timestamps),
        sum(ts <= cutoff for ts in timestamps),
    )
    assert train_rows + test_rows == total
    assert approx_split_cutoff(labelled_df.limit(0)).first() == (0, None, 0, 0)


def test_raw_preview_returns_source_rows_and_total_count(odd):
    row_counts = Counter(map(repr, map(tuple, odd.raw().collect())))
    preview_rows = raw_preview(odd.raw()).collect()
    assert [row.total_rows for row in preview_rows] == [row_counts.total()] * 5
    assert Counter(repr(row[:-1]) for row in preview_rows) <= row_counts


def test_cities_are_assigned_to_nearest_centroid(odd):
    result_df = cluster_cities_by_climate(odd.raw())
    query = """
        SELECT city, avg(temperature_c), stddev_samp(temperature_c), avg(humidity_pct),
            avg(wind_speed_kmh)
        FROM it WHERE temperature_c + humidity_pct + wind_speed_kmh IS NOT NULL
        GROUP BY city HAVING count(*) >= 24
    """
    assert_same_rows(
        result_df.drop("cluster"), query_reference_rows(odd.folder, "readings", query)
    )

    cities_pdf = result_df.toPandas()
    scaled_features = (
        cities_pdf[list(PROFILE_COLUMNS)] / cities_pdf[list(PROFILE_COLUMNS)].std()
    )
    centroids = scaled_features.groupby(cities_pdf.cluster).mean()
    distances = np.linalg.norm(
        scaled_features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert list(distances.argmin(axis=1)) == list(cities_pdf.cluster)


@pytest.mark.parametrize(
    ("levels", "clusters"), [([1.0, 1.0], 1), ([1.0, 1.0, 5.0], 2)]
)
def test_cluster_count_is_capped_by_distinct_profiles(spark, levels, clusters):
    rows = [
        (str(city), hour, temperature)
        for city, temperature in enumerate(levels)
        for hour in range(24)
    ]
    result_df = cluster_cities_by_climate(make_raw_df(spark, *rows))
    assert result_df.select("cluster").distinct().count() == clusters
