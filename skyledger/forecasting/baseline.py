"""The persistence (no-change) forecast, used as the baseline that every model must beat."""

from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.codes import weather_label
from skyledger.functions.measures import mean_absolute_error, root_mean_squared_error
from skyledger.functions.times import MICROS_PER_HOUR, epoch_micros
from skyledger.operators.cleaning import readings
from skyledger.operators.features import add_label, next_value
from skyledger.operators.splits import Split, SplitRule
from skyledger.schemas import LABEL_COLUMN
from skyledger.sources.scratch import materialize


def persistence_forecast() -> Column:
    """Return the current temperature as the naive forecast of the next one."""
    return F.col("temperature_c")


def forecast_error(forecast: Column) -> Column:
    """Return the signed error: the forecast minus the actual next temperature."""
    return forecast - F.col(LABEL_COLUMN)


def evaluate_persistence(labelled_df: DataFrame) -> DataFrame:
    """Compute the baseline's MAE and RMSE on the test set of each split rule."""
    labelled_df, error = materialize(labelled_df), forecast_error(
        persistence_forecast()
    )
    metric_dfs = (
        Split(labelled_df, rule).test.agg(
            F.lit(rule.name.lower()).alias("split_rule"),
            F.count("*").alias("test_rows"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
        for rule in SplitRule
    )
    return reduce(DataFrame.union, metric_dfs)


def evaluate_persistence_by_lead_time(raw_df: DataFrame) -> DataFrame:
    """Compute baseline error metrics by ``lead_hours``, the time to the next reading rounded up.

    The label is the next reading regardless of the time gap, so a single overall metric would mix
    forecast horizons ranging from minutes to days.
    """

    def add_label_and_lead_time(df: DataFrame, city_window: WindowSpec) -> DataFrame:
        observed_micros = epoch_micros("observed_at")
        return add_label(df, city_window).withColumn(
            "lead", next_value(observed_micros, city_window) - observed_micros
        )

    error = forecast_error(persistence_forecast())
    return (
        readings(raw_df)
        .with_neighbours(add_label_and_lead_time, reach=1)
        .rows.where(error.isNotNull())
        .groupBy(F.ceil(F.col("lead") / MICROS_PER_HOUR).alias("lead_hours"))
        .agg(
            F.count("*").alias("pairs"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
    )


def persistence_error_breakdown(test_df: DataFrame) -> DataFrame:
    """Compute baseline error metrics overall and by city, hour of day and weather condition.

    ``test_df`` must include a ``weather_code`` column.
    """
    dimensions = {
        "all": F.lit("all"),
        "city": F.col("city"),
        "hour": F.lpad(F.hour("observed_at").cast("string"), 2, "0"),
        "weather": weather_label(),
    }
    error = F.col("error")
    return (
        test_df.withColumns(
            {**dimensions, "error": forecast_error(persistence_forecast())}
        )
        .unpivot("error", list(dimensions), "dimension", "group_value")
        .groupBy("dimension", "group_value")
        .agg(
            F.count("*").alias("test_rows"),
            F.avg(error).alias("bias"),
            mean_absolute_error(error).alias("mae"),
            root_mean_squared_error(error).alias("rmse"),
        )
    )
