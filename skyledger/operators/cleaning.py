"""Reduce raw rows, which may be duplicated or conflicting, to one cleaned row per reading."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.codes import weather_label
from skyledger.functions.columns import is_distinct_from
from skyledger.functions.measures import finite_or_null, round_column, round_measure
from skyledger.functions.times import timestamp_literal
from skyledger.operators.keyed import first_per_key, semi_join
from skyledger.operators.series import KeyedSeries
from skyledger.schemas import (
    CLEANED,
    MEASURE_COLUMNS,
    MESSAGE_POSITION,
    READING_KEY,
    VALUE_COLUMNS,
)
from skyledger.sources.scratch import materialize

# Deduplication keeps the first row in these sort orders (ascending, nulls first). All rows in a
# load share one ``ingested_at``, so the value columns break ties to keep the result deterministic.
LOAD_ORDER = ("ingested_at", *VALUE_COLUMNS)
TOPIC_ORDER = ("published_at", *MESSAGE_POSITION.names)

# The rolling window covers the current reading and this many before it, regardless of time gaps.
ROLLING_LOOKBACK_ROWS = 2


def has_reading_key() -> Column:
    """Return whether both ``city`` and ``observed_at`` are non-null."""
    return F.col("city").isNotNull() & F.col("observed_at").isNotNull()


def loaded_before(cutoff: str) -> Column:
    """Return whether a raw row was ingested before ``cutoff`` or has a null ingestion time."""
    return F.col("ingested_at").isNull() | (
        F.col("ingested_at") < timestamp_literal(cutoff)
    )


def deduplicate_readings(
    raw_df: DataFrame, num_partitions: int | None = None
) -> KeyedSeries:
    """Keep the earliest ingested row per reading. Null cities and times are valid key values."""
    return KeyedSeries.of(raw_df).first_copies(LOAD_ORDER, num_partitions)


def deduplicate_messages(messages_df: DataFrame) -> DataFrame:
    """Keep the earliest decoded message for each reading."""
    return first_per_key(messages_df, READING_KEY, TOPIC_ORDER)


def readings(raw_df: DataFrame) -> KeyedSeries:
    """Return deduplicated readings for reports, dropping null keys and nulling non-finite measures."""
    deduplicated = deduplicate_readings(raw_df.where(has_reading_key()))
    return deduplicated.having(
        deduplicated.rows.withColumns(
            {name: finite_or_null(name) for name in MEASURE_COLUMNS}
        )
    )


def temperatures(raw_df: DataFrame) -> KeyedSeries:
    """Return the ``readings`` that have a non-null temperature."""
    return readings(raw_df).where(F.col("temperature_c").isNotNull())


def rolling_mean(city: WindowSpec) -> Column:
    """Return the rounded mean of the non-null temperatures in a city's latest three readings."""
    return round_measure(_unrounded_rolling_mean(city))


def _unrounded_rolling_mean(city: WindowSpec) -> Column:
    rolling_window = city.orderBy("observed_at").rowsBetween(
        -ROLLING_LOOKBACK_ROWS, Window.currentRow
    )
    return F.avg("temperature_c").over(rolling_window)


def add_rolling_mean(rows: DataFrame, city: WindowSpec, **further: Column) -> DataFrame:
    """Add ``temp_rolling_avg_c`` and any extra columns in ``further`` in a single window pass."""
    averaged_df = rows.withColumns(
        {"temp_rolling_avg_c": _unrounded_rolling_mean(city), **further}
    )
    return averaged_df.withColumn(
        "temp_rolling_avg_c", round_column("temp_rolling_avg_c")
    )


def clean_readings(raw_df: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Build the cleaned table: deduplicated readings with a weather description and rolling mean.

    Rows are sorted in ``num_partitions`` partitions, by default the session's shuffle partitions.
    """
    averaged_df = (
        deduplicate_readings(raw_df, num_partitions)
        .with_neighbours(add_rolling_mean, ROLLING_LOOKBACK_ROWS)
        .rows
    )
    return averaged_df.withColumn("weather_description", weather_label()).select(
        *CLEANED.names
    )


def preview_cleaned(raw_df: DataFrame, limit: int) -> DataFrame:
    """Return the first ``limit`` rows of ``clean_readings(raw_df)``, ordered by city and time.

    The rolling mean only uses preceding rows, so only the smallest keys need to be cleaned.
    """
    for key in (["city"], READING_KEY):
        smallest_keys_df = materialize(
            raw_df.select(*key).distinct().orderBy(*key).limit(limit)
        )
        raw_df = semi_join(raw_df, F.broadcast(smallest_keys_df), key)
    return clean_readings(raw_df).orderBy(*READING_KEY).limit(limit)


def get_changes_since(raw_df: DataFrame, cutoff: str) -> DataFrame:
    """Return cleaned rows that were ``inserted`` or had their mean ``revised`` since ``cutoff``.

    Deduplication keeps the same earliest row before and after the cutoff, so the old state is a
    subset of the new state and both can be computed in one pass.
    """

    def add_old_mean(rows: DataFrame, window: WindowSpec) -> DataFrame:
        return rows.withColumn(
            "old_rolling_avg_c", F.when(F.col("old"), rolling_mean(window))
        )

    deduplicated = deduplicate_readings(raw_df.withColumn("old", loaded_before(cutoff)))
    series = deduplicated.with_neighbours(add_rolling_mean, ROLLING_LOOKBACK_ROWS)
    if series.is_sliced:
        # Each sliced window step scans its input twice, so materialize to avoid recomputing the first.
        series = series.having(
            materialize(series.rows.drop(*VALUE_COLUMNS[1:], "ingested_at"))
        )
    series = series.with_neighbours(add_old_mean, ROLLING_LOOKBACK_ROWS, within=["old"])
    changed_df = series.rows.where(
        ~F.col("old") | is_distinct_from("old_rolling_avg_c", "temp_rolling_avg_c")
    )
    return changed_df.select(
        *READING_KEY,
        F.when(F.col("old"), "revised").otherwise("inserted").alias("change"),
        "temperature_c",
        "old_rolling_avg_c",
        F.col("temp_rolling_avg_c").alias("new_rolling_avg_c"),
    )
