"""Read-only plans that report on the recorded tables."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.functions.times import timestamp_literal
from skyledger.operators.cleaning import clean_readings
from skyledger.reports import (
    coverage,
    delivery,
    limits,
    quality,
    sensors,
    systems,
    weather,
)
from skyledger.sources.datasets import RecordedDataset


def raw_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five arbitrary raw rows with the table's row count."""
    return quality.raw_preview(RecordedDataset(spark, data_dir).raw())


def decode_weather_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each weather code's label and frequency in the raw table."""
    return quality.weather_code_counts(RecordedDataset(spark, data_dir).raw())


def raw_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data quality issues by ingestion date."""
    return quality.quality_by_day(RecordedDataset(spark, data_dir).raw())


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate readings and the values discarded by keeping the earliest row."""
    return quality.duplicate_conflicts(RecordedDataset(spark, data_dir).raw())


def unlisted_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city names in the raw table that are not among the configured locations."""
    dataset = RecordedDataset(spark, data_dir)
    return quality.unlisted_city_names(dataset.raw(), dataset.locations())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cities and readings per day, per week and overall."""
    return quality.approx_distinct_counts(RecordedDataset(spark, data_dir).raw())


def fetch_retry_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize fetch outcomes by city and day."""
    return delivery.fetch_retry_outcomes(RecordedDataset(spark, data_dir).responses())


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag of each consumer group per partition."""
    dataset = RecordedDataset(spark, data_dir)
    return delivery.consumer_lag(dataset.messages(), dataset.commits())


def offset_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find commits that rewound a consumer group to offsets it had already consumed."""
    return delivery.offset_rewinds(RecordedDataset(spark, data_dir).commits())


def payload_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift as the missing and unexpected payload keys per day."""
    return delivery.payload_key_drift(RecordedDataset(spark, data_dir).messages())


def reconcile_topic_with_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the topic with the raw table by day."""
    dataset = RecordedDataset(spark, data_dir)
    return delivery.reconcile_topic_with_raw(dataset.messages(), dataset.raw())


def ingest_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each city's ingestion latency into the raw table."""
    return delivery.ingest_delays(RecordedDataset(spark, data_dir).raw())


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each city's hourly readings."""
    return coverage.reading_gaps(RecordedDataset(spark, data_dir).raw())


def daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hours covered by readings for every configured city and day."""
    dataset = RecordedDataset(spark, data_dir)
    return coverage.daily_coverage(dataset.raw(), dataset.locations())


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperatures that differ sharply from both the previous and the next reading."""
    return sensors.temperature_spikes(RecordedDataset(spark, data_dir).raw())


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect runs of consecutive readings in which a city's temperature is constant."""
    return sensors.stuck_sensor_runs(RecordedDataset(spark, data_dir).raw())


def neighbour_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each city's hourly temperature with that of its nearest neighbours."""
    dataset = RecordedDataset(spark, data_dir)
    return sensors.neighbour_check(dataset.raw(), dataset.locations())


def robust_city_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's plausible temperature range."""
    return limits.robust_city_limits(RecordedDataset(spark, data_dir).raw())


def current_conditions(
    spark: SparkSession, data_dir: str, report_time: str = "2024-04-01 00:00"
) -> DataFrame:
    """Return each configured city's latest cleaned reading and its staleness at ``report_time``."""
    dataset = RecordedDataset(spark, data_dir)
    cleaned_df = clean_readings(dataset.raw())
    return weather.current_conditions(
        cleaned_df, dataset.locations(), timestamp_literal(report_time)
    )


def daily_city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather by city and day."""
    return weather.daily_city_summary(RecordedDataset(spark, data_dir).raw())


def daily_extreme_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten hottest, coldest and windiest cities for each day."""
    return weather.daily_extreme_cities(RecordedDataset(spark, data_dir).raw())


def temperature_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each temperature is for its city and hour of day."""
    return weather.temperature_anomalies(RecordedDataset(spark, data_dir).raw())


def condition_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the transitions between consecutive weather conditions."""
    return weather.condition_transitions(RecordedDataset(spark, data_dir).raw())


def approx_city_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lower, middle and upper temperature quantiles for each city."""
    return weather.approx_city_quantiles(RecordedDataset(spark, data_dir).raw())


def rain_systems(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the extent and duration of each precipitation system."""
    dataset = RecordedDataset(spark, data_dir)
    return systems.rain_systems(dataset.raw(), dataset.locations())
