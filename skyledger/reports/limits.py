"""Plausible temperature ranges per city, computed by sigma clipping."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from skyledger.operators.cleaning import temperatures
from skyledger.operators.series import KeyedSeries
from skyledger.schemas import DOUBLE, INT, LONG, STRING, build_schema
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import create_local_df

MIN_TEMPERATURES = 10
CLIP_STDDEVS = 3

LIMITS_SCHEMA = build_schema(
    city=STRING, kept=LONG, discarded=LONG, rounds=INT, lower_c=DOUBLE, upper_c=DOUBLE
)
_LIMITS_ARROW_SCHEMA = to_arrow_schema(LIMITS_SCHEMA)


class _ClippingState:
    """Sigma-clipping state for one city: the range of retained values and the resulting limits."""

    def __init__(self, city: str) -> None:
        self.city = city
        self.floor, self.ceiling = -math.inf, math.inf
        self.counts: list[int] = []
        self.limits = (math.nan, math.nan)
        self.settled = False

    def step(
        self, count: int, mean: float, stddev: float, min_value: float, max_value: float
    ) -> None:
        """Run one clipping iteration, given the statistics of the values in the current range."""
        self.counts.append(count)
        lower, upper = self.limits = (
            mean - CLIP_STDDEVS * stddev,
            mean + CLIP_STDDEVS * stddev,
        )
        self.floor, self.ceiling = max(self.floor, lower), min(self.ceiling, upper)
        self.settled = min_value == max_value or not (
            min_value < lower or max_value > upper
        )

    def row(self) -> tuple:
        """Return the result as a tuple in ``LIMITS_SCHEMA`` column order."""
        kept_count = self.counts[-1]
        return (
            self.city,
            kept_count,
            self.counts[0] - kept_count,
            len(self.counts) - 1,
            *self.limits,
        )


def robust_city_limits(raw: DataFrame) -> DataFrame:
    """Compute each city's limits by dropping temperatures beyond three sigma until convergence.

    Thermometers report few distinct values, so even the busiest city normally has a small
    histogram that a single task can clip to convergence. Cities whose histograms are too large
    for that fall back to iterative distributed aggregation.
    """
    temperatures_df = temperatures(raw).rows.select("city", "temperature_c")
    histograms = KeyedSeries.of(
        materialize(temperatures_df.groupBy("city", "temperature_c").count()),
        along="temperature_c",
    )
    small_histograms_df = histograms.rows.where(~histograms.is_heavy)
    limits_df = small_histograms_df.groupBy("city").applyInArrow(
        _clip_histogram, LIMITS_SCHEMA
    )
    if histograms.is_sliced:
        skewed_df = materialize(temperatures_df.where(histograms.is_heavy))
        limits_df = limits_df.union(_clip_by_aggregation(skewed_df))
    return limits_df.where(F.col("kept") + F.col("discarded") >= MIN_TEMPERATURES)


def _clip_histogram(histogram: pa.Table) -> pa.Table:
    histogram = histogram.sort_by("temperature_c")
    values = histogram["temperature_c"].to_numpy()
    counts = histogram["count"].to_numpy()
    state = _ClippingState(histogram["city"][0].as_py())
    while not state.settled:
        in_range = (values >= state.floor) & (values <= state.ceiling)
        values = values[in_range]
        counts = counts[in_range]
        count = int(counts.sum())
        mean = np.average(values, weights=counts)
        stddev = math.sqrt(counts @ (values - mean) ** 2 / max(count - 1, 1))
        state.step(count, mean, stddev, values[0], values[-1])
    result = dict(zip(LIMITS_SCHEMA.names, state.row(), strict=True))
    return pa.Table.from_pylist([result], _LIMITS_ARROW_SCHEMA)


def _clip_by_aggregation(df: DataFrame) -> DataFrame:
    """Clip all skewed cities together, broadcasting and collecting only one row per city."""
    spark = df.sparkSession
    value = F.col("temperature_c")
    states = {
        city: _ClippingState(city) for (city,) in df.select("city").distinct().collect()
    }
    aggregates = (
        F.count("*"),
        F.avg(value),
        F.stddev_samp(value),
        F.min(value),
        F.max(value),
    )
    while unconverged := [state for state in states.values() if not state.settled]:
        ranges_df = create_local_df(
            spark,
            [(state.city, state.floor, state.ceiling) for state in unconverged],
            build_schema(city=STRING, floor=DOUBLE, ceiling=DOUBLE),
        )
        in_range = value.between(F.col("floor"), F.col("ceiling"))
        inliers_df = df.join(F.broadcast(ranges_df), "city").where(in_range)
        for city, *stats in inliers_df.groupBy("city").agg(*aggregates).collect():
            states[city].step(*stats)
    return create_local_df(
        spark, [state.row() for state in states.values()], LIMITS_SCHEMA
    )
