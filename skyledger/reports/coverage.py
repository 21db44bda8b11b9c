"""Reports on missing readings. Missed hours are never backfilled, so gaps are permanent."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.times import date_of, epoch_hour
from skyledger.operators.cleaning import has_reading_key, readings


def reading_gaps(raw: DataFrame) -> DataFrame:
    """Find consecutive readings of a city that are separated by at least one full clock hour.

    Gaps only occur between clock hours, so the window input is pre-aggregated by city and hour.
    """
    hourly_df = (
        raw.where(has_reading_key())
        .groupBy("city", epoch_hour("observed_at").alias("hour"))
        .agg(F.min("observed_at").alias("first"), F.max("observed_at").alias("last"))
    )
    city_window = Window.partitionBy("city").orderBy("hour")
    return hourly_df.select(
        "city",
        F.lag("last").over(city_window).alias("gap_start"),
        F.col("first").alias("gap_end"),
        (F.col("hour") - F.lag("hour").over(city_window) - 1).alias("missed_hours"),
    ).where(F.col("missed_hours") > 0)


def daily_coverage(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Count the hours covered by each listed city, for every day on which any city reported."""
    observed_date = date_of("observed_at").alias("observed_date")
    hour_bit = F.expr("shiftleft(1, hour(observed_at))")
    measured_hour_bit = F.when(F.col("temperature_c").isNotNull(), hour_bit)
    coverage_df = (
        readings(raw)
        .rows.groupBy("city", observed_date)
        .agg(
            F.count("*").alias("readings"),
            F.bit_count(F.bit_or(hour_bit)).alias("hours_covered"),
            F.bit_count(F.bit_or(measured_hour_bit)).alias("hours_with_temperature"),
        )
    )
    dates_df = raw.where(has_reading_key()).select(observed_date).distinct()
    expected_df = locations.withColumn(
        "calendar", dates_df.agg(F.collect_list("observed_date")).scalar()
    )
    expected_df = expected_df.select(
        "city", F.explode("calendar").alias("observed_date")
    )
    return expected_df.join(coverage_df, ["city", "observed_date"], "left").fillna(0)
