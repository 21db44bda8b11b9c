"""Forecast the probability of precipitation (rain, snow or storm) at a city's next reading."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from skyledger.forecasting.models import (
    fit,
    num_training_partitions,
    require_nonzero_count,
)
from skyledger.functions.codes import is_precipitation
from skyledger.operators.splits import Split
from skyledger.schemas import FEATURE_COLUMNS, READING_KEY

# Light regularisation keeps the weights finite if the training data is linearly separable.
REG_PARAM = 1e-3


def forecast_precipitation(split: Split) -> DataFrame:
    """Fit a logistic regression on the six features plus ``wet_now``, and score the test set.

    Requires ``weather_code`` and ``next_weather_code`` columns. Rows missing either are dropped.
    """

    def add_precipitation_labels(df: DataFrame) -> DataFrame:
        flag_cols = {
            "wet_now": is_precipitation("weather_code"),
            "wet_next": is_precipitation("next_weather_code"),
        }
        valid_df = df.withColumns(flag_cols).dropna(subset=list(flag_cols))
        return valid_df.withColumn("label", valid_df["wet_next"].cast("double"))

    train_df = add_precipitation_labels(split.train)
    # Repartition because MLlib caches rows deserialised, and one Parquet split can hold millions.
    repartitioned_df = train_df.repartition(
        num_training_partitions(require_nonzero_count(train_df.count(), "train")),
        *READING_KEY
    )
    model = fit(
        LogisticRegression(regParam=REG_PARAM, tol=1e-4),
        repartitioned_df,
        [*FEATURE_COLUMNS, "wet_now"],
    )
    # Use 1 - P(dry), since a model trained only on dry weather has no probability for class 1.
    wet_probability = 1 - vector_to_array("probability")[0]
    return model.transform(add_precipitation_labels(split.test)).select(
        *READING_KEY, "wet_now", "wet_next", wet_probability.alias("probability")
    )
