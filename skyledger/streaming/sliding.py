"""Streaming sliding-window aggregates per city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import hours_interval, hourly_sequence
from skyledger.jobs.ingest import ValidatedBatch
from skyledger.operators.cleaning import deduplicate_messages
from skyledger.schemas import DOUBLE, LONG, STRING, TIME, build_schema
from skyledger.streaming.views import (
    CITY_HOUR,
    HISTORY,
    BatchView,
    keyed_arrivals,
    remember,
)

WINDOW_HOURS = 3

WINDOW_SCHEMA = build_schema(
    city=STRING,
    window_start=TIME,
    readings=LONG,
    mean_temp_c=DOUBLE,
    min_temp_c=DOUBLE,
    max_temp_c=DOUBLE,
    max_wind_kmh=DOUBLE,
)


class SlidingSummary(BatchView):
    """Per-city temperature and wind statistics over three-hour windows that slide hourly."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self.day_table("history", HISTORY)
        self.table = self.keyed_table(
            "windows", WINDOW_SCHEMA, ["city", "window_start"]
        )

    def update(self, batch: ValidatedBatch, batch_id: int) -> None:
        new_messages = keyed_arrivals(batch)
        # The windows containing a new reading extend up to two hours before and after its hour.
        reading_hour = F.col("arrival")
        overlap = hours_interval(WINDOW_HOURS - 1)
        hour_range = hourly_sequence(reading_hour - overlap, reading_hour + overlap)
        affected_hours = (
            new_messages.select("city", F.col("hour_start").alias("arrival"))
            .withColumn("hour_start", F.explode(hour_range))
            .groupBy(*CITY_HOUR)
            .agg(F.max(F.col("hour_start") <= reading_hour).alias("starts_period"))
        )
        window_starts = hourly_sequence(
            F.col("hour_start") - overlap, F.col("hour_start")
        )
        summaries = (
            deduplicate_messages(
                remember(self.history, new_messages, CITY_HOUR, affected_hours)
            )
            .withColumn("hour_start", F.explode(window_starts))
            .groupBy(*CITY_HOUR)
            .agg(
                F.count("*").alias("readings"),
                F.avg("temperature_c").alias("mean_temp_c"),
                F.min("temperature_c").alias("min_temp_c"),
                F.max("temperature_c").alias("max_temp_c"),
                F.max("wind_speed_kmh").alias("max_wind_kmh"),
            )
            .join(
                affected_hours.where("starts_period").hint("merge"),
                CITY_HOUR,
                "left_semi",
            )
            .withColumnRenamed("hour_start", "window_start")
        )
        self.table.upsert(summaries)

    def read(self) -> DataFrame:
        return self.table.read()
