"""Feature engineering and labelling for model training and scoring."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import all_of
from skyledger.functions.measures import finite_or_null
from skyledger.functions.times import cyclical_hour_features
from skyledger.operators.cleaning import (
    ROLLING_LOOKBACK_ROWS,
    add_rolling_mean,
    deduplicate_readings,
)
from skyledger.operators.series import KeyedSeries
from skyledger.schemas import (
    FEATURE_COLUMNS,
    LABEL_COLUMN,
    LABELLED,
    MEASURE_COLUMNS,
    READING_KEY,
)

MEASURED_FEATURES = (*MEASURE_COLUMNS, "temp_rolling_avg_c")
# The only columns that training reads from the cleaned table.
TRAINING_COLUMNS = (*READING_KEY, *MEASURED_FEATURES)


def with_features(cleaned: DataFrame) -> DataFrame:
    """Add the six features: the measurements (null if not finite) and the cyclical hour of day."""
    measured_features = {name: finite_or_null(name) for name in MEASURED_FEATURES}
    return cleaned.withColumns(
        {**measured_features, **cyclical_hour_features("observed_at")}
    )


def has_all_features() -> Column:
    """Return whether all six features are non-null."""
    return all_of(F.col(name).isNotNull() for name in FEATURE_COLUMNS)


def get_scorable_rows(cleaned: DataFrame) -> DataFrame:
    """Return the readings with a non-null city and all features. No label is required."""
    return with_features(cleaned).where(F.col("city").isNotNull() & has_all_features())


def next_value(value: Column, city: WindowSpec) -> Column:
    """Return ``value`` from the city's next reading, regardless of the gap. Null timestamps sort last."""
    return F.lead(value).over(city.orderBy(F.asc_nulls_last("observed_at")))


def add_label(rows: DataFrame, city: WindowSpec) -> DataFrame:
    """Add the next reading's temperature as the label, without skipping nulls."""
    return rows.withColumn(
        LABEL_COLUMN, next_value(finite_or_null("temperature_c"), city)
    )


def select_labelled_rows(rows: DataFrame, *extra_columns: str) -> DataFrame:
    """Select training rows with a non-null city and label. Rows with null features are kept."""
    labelled = rows.where(F.col("city").isNotNull() & F.col(LABEL_COLUMN).isNotNull())
    return with_features(labelled).select(*LABELLED.names, *extra_columns)


def label_cleaned(cleaned: DataFrame) -> DataFrame:
    """Build training rows from a materialized cleaned table."""
    readings = cleaned.select(*TRAINING_COLUMNS).where(F.col("city").isNotNull())
    return select_labelled_rows(
        KeyedSeries.of(readings).with_neighbours(add_label, reach=1).rows
    )


def label_raw(raw: DataFrame, with_codes: bool = False) -> DataFrame:
    """Build training rows directly from raw rows, cleaning and labelling in a single shuffle.

    ``with_codes`` adds ``weather_code`` and ``next_weather_code``.
    """
    extra_columns = ("weather_code", "next_weather_code") if with_codes else ()
    return select_labelled_rows(_clean_and_label(raw), *extra_columns)


def build_features_with_unlabelled(raw: DataFrame) -> DataFrame:
    """Build the same rows as ``label_raw``, but also keep readings whose label is null."""
    return with_features(_clean_and_label(raw)).select(*LABELLED.names)


def _clean_and_label(raw: DataFrame) -> DataFrame:
    def add_mean_and_labels(rows: DataFrame, city: WindowSpec) -> DataFrame:
        labels = {
            LABEL_COLUMN: _next_value_for_distinct_times("temperature_c", city),
            "next_weather_code": _next_value_for_distinct_times("weather_code", city),
        }
        return add_rolling_mean(rows, city, **labels).withColumn(
            LABEL_COLUMN, finite_or_null(LABEL_COLUMN)
        )

    deduplicated = deduplicate_readings(raw.where(F.col("city").isNotNull()))
    return deduplicated.with_neighbours(add_mean_and_labels, ROLLING_LOOKBACK_ROWS).rows


def _next_value_for_distinct_times(column: str, city: WindowSpec) -> Column:
    """Compute ``next_value`` for unique timestamps, reusing the rolling mean's order to avoid a sort.

    That order puts the null-timestamp reading first, so the city's last row looks back to it.
    """
    time = F.col("observed_at")
    window = city.orderBy("observed_at")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    null_time_value = F.first(F.when(time.isNull(), F.col(column))).over(running_window)
    lead_value = F.when(
        F.lead(time).over(window).isNotNull(), F.lead(column).over(window)
    )
    return F.when(time.isNotNull(), lead_value.otherwise(null_time_value))
