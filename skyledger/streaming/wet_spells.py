"""Streaming sessionization of rain, snow and storm readings into wet spells."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.codes import is_precipitation
from skyledger.functions.times import truncate_to_hour, hours_interval, hourly_sequence
from skyledger.jobs.ingest import ValidatedBatch
from skyledger.operators.cleaning import deduplicate_messages
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import DOUBLE, INT, LONG, STRING, TIME, build_schema
from skyledger.sources.day_index import DayIndex
from skyledger.sources.scratch import materialize
from skyledger.streaming.views import (
    CITY_HOUR,
    HISTORY,
    BatchView,
    keyed_arrivals,
    remember,
)

SESSION_GAP = "INTERVAL 90 MINUTES"
# Readings within SESSION_GAP of each other are at most this many hourly buckets apart.
SESSION_GAP_HOURS = 2

SPELL_SCHEMA = build_schema(
    city=STRING,
    spell_start=TIME,
    spell_end=TIME,
    readings=LONG,
    worst_code=INT,
    max_wind_kmh=DOUBLE,
)


class WetSpells(BatchView):
    """Per-city sessions (spells) of wet readings that are at most 90 minutes apart.

    A new message can extend a spell, merge two, or split one if it is an earlier duplicate with a
    dry weather code. Spells near each new message are therefore deleted and recomputed.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self.day_table("history", HISTORY)
        self.table = self.keyed_table("spells", SPELL_SCHEMA, ["city", "spell_start"])

    def update(self, batch: ValidatedBatch, batch_id: int) -> None:
        new_messages = keyed_arrivals(batch)
        batch_hours = materialize(new_messages.select(*CITY_HOUR).distinct())
        stale_spells = materialize(
            _explode_hours(self._spells_around(batch_hours), margin=SESSION_GAP_HOURS)
            .join(batch_hours, CITY_HOUR, "left_semi")
            .select("city", "spell_start", "spell_end")
            .distinct()
        )
        # Two spells never share an hourly bucket, so these hours contain only complete spells.
        stale_hours = _explode_hours(stale_spells, margin=0).select(*CITY_HOUR)
        affected_hours = batch_hours.union(stale_hours)
        readings = deduplicate_messages(
            remember(self.history, new_messages, CITY_HOUR, affected_hours)
        )
        self.table.upsert(_sessionize_wet_readings(readings), deletions=stale_spells)

    def read(self) -> DataFrame:
        return self.table.read()

    def _spells_around(self, city_hours: DataFrame) -> DataFrame:
        """Return stored spells that overlap each city's hour range, padded by the session gap.

        A city's spells never overlap, so a matching spell of any length must have started on one
        of the nearest days that contain a spell start.
        """
        if self.table.is_new():
            return self.table.read([])
        lookup_keys = city_hours.withColumnRenamed("hour_start", "spell_start")
        days = DayIndex(self.table.base).days_near(lookup_keys, reach=2)
        time_ranges = city_hours.groupBy("city").agg(
            (F.min("hour_start") - hours_interval(SESSION_GAP_HOURS)).alias("first"),
            (F.max("hour_start") + hours_interval(SESSION_GAP_HOURS + 1)).alias("end"),
        )
        spells = self.table.read([*days, *self.table.pending_partitions()])
        overlaps_range = (F.col("spell_end") >= F.col("first")) & (
            F.col("spell_start") < F.col("end")
        )
        return LookupTable.of(time_ranges, ["city"]).join(spells).where(overlaps_range)


def _explode_hours(spells: DataFrame, margin: int) -> DataFrame:
    first = truncate_to_hour("spell_start") - hours_interval(margin)
    last = truncate_to_hour("spell_end") + hours_interval(margin)
    return spells.withColumn("hour_start", F.explode(hourly_sequence(first, last)))


def _sessionize_wet_readings(readings: DataFrame) -> DataFrame:
    """Group wet readings into spells, pre-aggregating to one window row per city and hour."""
    aggregations = (
        F.min("spell_start").alias("spell_start"),
        F.max("spell_end").alias("spell_end"),
        F.sum("readings").alias("readings"),
        F.max("worst_code").alias("worst_code"),
        F.max("max_wind_kmh").alias("max_wind_kmh"),
    )
    spell_columns = {
        "spell_start": F.col("observed_at"),
        "spell_end": F.col("observed_at"),
        "readings": F.lit(1),
        "worst_code": F.col("weather_code"),
        "max_wind_kmh": F.col("wind_speed_kmh"),
    }
    hourly = (
        readings.where(is_precipitation())
        .withColumns(spell_columns)
        .groupBy(*CITY_HOUR)
        .agg(*aggregations)
    )
    city_window = Window.partitionBy("city").orderBy("hour_start")
    gap = F.col("spell_start") - F.lag("spell_end").over(city_window)
    spell_id = F.count_if(gap > F.expr(SESSION_GAP)).over(city_window)
    return (
        hourly.withColumn("spell", spell_id).groupBy("city", "spell").agg(*aggregations)
    )
