"""Time-based features, computed over time intervals rather than row counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_MINUTE,
    date_of,
    epoch_hour,
    epoch_micros,
    from_epoch_hour,
    micros_of_day,
)
from skyledger.operators.cleaning import readings, temperatures
from skyledger.operators.series import RunningAggregate
from skyledger.schemas import READING_KEY


def compute_trailing_day_stats(raw_df: DataFrame) -> DataFrame:
    """Compute the trailing 24-hour temperature count, mean, minimum and maximum for each reading.

    A sliding window frame would rescan a full day of readings for every row. The window always
    consists of today up to the current time of day plus yesterday after it, and both parts are
    running aggregates. Each reading is therefore duplicated into the following day, so only one
    forward and one backward pass are needed.
    """
    series = readings(raw_df)
    # Shift the copy back one microsecond to exclude readings that are exactly 24 hours old.
    day_offset = F.col("copy")
    exploded_df = series.rows.withColumn("copy", F.explode(F.lit([0, 1]))).withColumns(
        {
            "day": F.date_add(date_of("observed_at"), day_offset),
            "at": micros_of_day("observed_at") - day_offset,
        }
    )

    aggregates = {}
    for prefix, offset, backwards in (("today", 0, False), ("yesterday", 1, True)):
        value = F.when(day_offset == offset, F.col("temperature_c"))
        aggregates[f"{prefix}_count"] = RunningAggregate.sum(
            value.isNotNull().cast("long"), backwards
        )
        aggregates[f"{prefix}_sum"] = RunningAggregate.sum(
            F.zeroifnull(value), backwards
        )
        aggregates[f"{prefix}_min"] = RunningAggregate.min(value, backwards)
        aggregates[f"{prefix}_max"] = RunningAggregate.max(value, backwards)
    partial_stats = (
        series.having(exploded_df)
        .sliced_along("at")
        .with_running(aggregates, within=["day"])
    )

    count = F.col("today_count") + F.col("yesterday_count")
    return partial_stats.rows.where(day_offset == 0).select(
        *READING_KEY,
        count.alias("temperatures"),
        F.try_divide(F.col("today_sum") + F.col("yesterday_sum"), count).alias(
            "mean_temp_c"
        ),
        F.least("today_min", "yesterday_min").alias("min_temp_c"),
        F.greatest("today_max", "yesterday_max").alias("max_temp_c"),
    )


def resample_hourly(raw_df: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Resample each city's temperature hourly, interpolating across gaps up to ``max_gap_hours``.

    Only the first and last reading of each hour can be adjacent to an hour boundary, so the
    readings are pre-aggregated to those two before the per-city window sort.
    """
    observed_micros = epoch_micros("observed_at")
    hourly_df = (
        temperatures(raw_df)
        .rows.groupBy("city", epoch_hour("observed_at").alias("hour"))
        .agg(
            F.min(observed_micros).alias("first_at"),
            F.min_by("temperature_c", "observed_at").alias("first_c"),
            F.max(observed_micros).alias("last_at"),
            F.max_by("temperature_c", "observed_at").alias("last_c"),
        )
    )
    city_window = Window.partitionBy("city").orderBy("hour")
    previous = F.lag(F.struct("hour", "last_at", "last_c")).over(city_window)

    start_at = F.col("previous.last_at")
    start_c = F.col("previous.last_c")
    end_at = F.col("first_at")
    end_c = F.col("first_c")
    within_max_gap = end_at - start_at <= max_gap_hours * MICROS_PER_HOUR
    grid_hours = F.when(
        within_max_gap, F.sequence(F.col("previous.hour") + 1, F.col("hour"))
    ).when(end_at == F.col("hour") * MICROS_PER_HOUR, F.array("hour"))
    grid_micros = F.col("grid_hour") * MICROS_PER_HOUR
    is_interpolated = grid_micros != end_at
    interpolated_c = start_c + (end_c - start_c) * (
        (grid_micros - start_at) / (end_at - start_at)
    )
    return (
        hourly_df.withColumn("previous", previous)
        .withColumn("grid_hour", F.explode(grid_hours))
        .select(
            "city",
            from_epoch_hour("grid_hour").alias("grid_at"),
            F.when(is_interpolated, interpolated_c)
            .otherwise(end_c)
            .alias("temperature_c"),
            is_interpolated.alias("interpolated"),
        )
    )


def add_horizon_labels(
    raw_df: DataFrame,
    horizons: tuple[int, ...] = (1, 6, 24),
    tolerance_minutes: int = 30,
) -> DataFrame:
    """Label each reading with the temperature measured nearest to each horizon, given in hours.

    This is a sort-based as-of join: a probe row for each target time is sorted together with the
    readings and takes the nearest temperature on either side. Ties go to the earlier reading.
    """
    series = readings(raw_df)
    horizon, target_at = F.col("horizon"), F.col("at")
    probes_df = series.rows.withColumn(
        "horizon", F.explode(F.lit([0, *horizons]))
    ).withColumn("at", epoch_micros("observed_at") + horizon * MICROS_PER_HOUR)
    is_measured = (horizon == 0) & F.col("temperature_c").isNotNull()
    measurement = F.when(is_measured, F.struct("at", "temperature_c"))
    neighbours = {
        "before": RunningAggregate.max(measurement),
        "after": RunningAggregate.min(measurement, backwards=True),
    }
    neighbours_df = (
        series.having(probes_df).sliced_along("at").with_running(neighbours).rows
    )

    def build_candidate(side: str) -> Column:
        distance = F.abs(F.col(f"{side}.at") - target_at)
        candidate = F.struct(distance.alias("distance"), F.col(side).alias("reading"))
        return F.when(distance <= tolerance_minutes * MICROS_PER_MINUTE, candidate)

    nearest_temp = F.least(build_candidate("before"), build_candidate("after"))[
        "reading"
    ]["temperature_c"]
    labels = [
        F.max(F.when(horizon == hours_ahead, F.col("nearest"))).alias(
            f"temp_in_{hours_ahead}h"
        )
        for hours_ahead in horizons
    ]
    matched_df = neighbours_df.withColumn("nearest", nearest_temp)
    return matched_df.groupBy(*READING_KEY).agg(
        F.max("temperature_c").alias("temperature_c"), *labels
    )
