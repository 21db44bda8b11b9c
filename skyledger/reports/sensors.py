"""Sensor fault detection: temperature spikes, stuck values and deviation from nearby cities."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.functions.measures import round_measure
from skyledger.functions.times import date_of, hours_interval
from skyledger.operators.cleaning import readings, temperatures
from skyledger.operators.lookup import LookupTable
from skyledger.operators.nearby import SITE_KEY, find_nearest_cities
from skyledger.schemas import READING_KEY
from skyledger.sources.scratch import materialize


def temperature_spikes(
    raw: DataFrame, threshold_c: float = 8, within_hours: int = 3
) -> DataFrame:
    """Find readings more than ``threshold_c`` above, or below, both adjacent readings."""

    def add_adjacent_readings(df: DataFrame, city_window: WindowSpec) -> DataFrame:
        time_window = city_window.orderBy("observed_at")
        return df.withColumns(
            {
                "previous_c": F.lag("temperature_c").over(time_window),
                "next_c": F.lead("temperature_c").over(time_window),
                "since": F.col("observed_at") - F.lag("observed_at").over(time_window),
                "until": F.lead("observed_at").over(time_window) - F.col("observed_at"),
            }
        )

    max_gap = hours_interval(within_hours)
    rise = round_measure(F.col("temperature_c") - F.col("previous_c"))
    fall = round_measure(F.col("temperature_c") - F.col("next_c"))
    return (
        temperatures(raw)
        .with_neighbours(add_adjacent_readings, reach=1)
        .rows.where((F.col("since") <= max_gap) & (F.col("until") <= max_gap))
        .where(
            (F.least(rise, fall) > threshold_c)
            | (F.greatest(rise, fall) < -threshold_c)
        )
        .select(*READING_KEY, "temperature_c", "previous_c", "next_c")
    )


def stuck_sensor_runs(
    raw: DataFrame, min_readings: int = 4, min_hours: int = 6
) -> DataFrame:
    """Find long runs of identical temperatures, which inflate the naive forecast's accuracy."""
    series = readings(raw)
    slice_window = Window.partitionBy(*series.slice_key).orderBy("observed_at")
    segments_df = series.rows.select(
        *series.slice_key,
        F.col("observed_at").alias("run_start"),
        F.col("observed_at").alias("run_end"),
        F.lit(1).alias("readings"),
        "temperature_c",
        F.lag("observed_at").over(slice_window).isNull().alias("opens_slice"),
        F.lead("observed_at").over(slice_window).isNull().alias("closes_slice"),
    )
    runs_df = _merge_adjacent_runs(
        segments_df, series.slice_key, may_continue=F.lit(True)
    )
    if series.is_sliced:
        at_boundary = series.is_heavy & (F.col("opens_slice") | F.col("closes_slice"))
        merged_df = _merge_adjacent_runs(
            runs_df.where(at_boundary), ["city"], F.col("opens_slice")
        )
        runs_df = (
            runs_df.where(~at_boundary).select(*merged_df.columns).union(merged_df)
        )

    meets_min_duration = F.col("run_end") - F.col("run_start") >= hours_interval(
        min_hours
    )
    stuck_df = runs_df.where((F.col("readings") >= min_readings) & meets_min_duration)
    return stuck_df.select("city", "run_start", "run_end", "readings", "temperature_c")


def _merge_adjacent_runs(
    segments_df: DataFrame, group_keys: Sequence[str], may_continue: Column
) -> DataFrame:
    window = Window.partitionBy(*group_keys).orderBy("run_start")
    continues_run = may_continue & (
        F.col("temperature_c") == F.lag("temperature_c").over(window)
    )
    numbered_df = segments_df.withColumn(
        "run", F.count_if(~continues_run.eqNullSafe(True)).over(window)
    )
    return numbered_df.groupBy(*group_keys, "run").agg(
        F.min("run_start").alias("run_start"),
        F.sum("readings").alias("readings"),
        *(
            F.max(name).alias(name)
            for name in ("run_end", "temperature_c", "opens_slice", "closes_slice")
        ),
    )


def neighbour_check(
    raw: DataFrame,
    locations: DataFrame,
    num_neighbours: int = 5,
    radius_m: int = 50_000,
    tolerance_c: float = 8,
) -> DataFrame:
    """Compare each city's hourly temperature with the median of its nearest cities.

    At least two neighbours must have reported in that hour. A city's 24 hourly values are shuffled
    as one array per day. Neighbour values are collected per site rather than per city, to avoid
    join skew when many cities share coordinates. Each site collects ``num_neighbours + 1`` cities,
    and each city at the site excludes itself or, if it is not among them, the farthest.
    """
    hourly_avgs = (
        F.avg(F.when(F.col("hour") == hour, F.col("temperature_c")))
        for hour in range(24)
    )
    daily_df = materialize(
        temperatures(raw)
        .rows.withColumn("hour", F.hour("observed_at"))
        .groupBy("city", date_of("observed_at").alias("day"))
        .agg(F.array(*hourly_avgs).alias("hourly"))
    )
    nearest_df = materialize(
        find_nearest_cities(locations, num_neighbours + 1, radius_m)
    )
    site_neighbours_df = (
        nearest_df.join(daily_df, "city")
        .groupBy(*SITE_KEY, "day")
        .agg(F.collect_list(F.struct("rank", "hourly")).alias("around"))
    )
    city_ranks_df = locations.join(nearest_df, [*SITE_KEY, "city"], "left").fillna(
        {"rank": num_neighbours + 1}
    )

    entries = (F.get("around", index) for index in range(num_neighbours + 1))
    neighbour_temps = [
        F.when(e["rank"] != F.col("rank"), F.get(e["hourly"], "hour")) for e in entries
    ]
    count = F.size("others")
    middle_values = (F.get("others", F.shiftright(n, 1)) for n in (count - 1, count))
    deviation = F.round(F.abs(F.col("city_temp_c") - F.col("neighbour_median_c")), 4)
    return (
        LookupTable.of(site_neighbours_df, [*SITE_KEY, "day"])
        .join(daily_df.join(city_ranks_df, "city"))
        .select("*", F.posexplode("hourly").alias("hour", "city_temp_c"))
        .where(F.col("city_temp_c").isNotNull())
        .withColumn(
            "others",
            evaluate_once(F.sort_array(F.array_compact(F.array(*neighbour_temps)))),
        )
        .where(count >= 2)
        .select(
            "city",
            (F.col("day").cast("timestamp_ntz") + hours_interval(F.col("hour"))).alias(
                "hour_start"
            ),
            "city_temp_c",
            count.alias("neighbours"),
            (sum(middle_values) / 2).alias("neighbour_median_c"),
        )
        .withColumn("suspect", deviation > tolerance_c)
    )
