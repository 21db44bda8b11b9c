"""Global and per-city linear regression models for the next temperature.

A linear fit needs only the column means and the scatter matrix. Spark computes these in two
passes, with partial aggregation handling skewed cities, which leaves a 6x6 linear system to solve.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from skyledger.forecasting.baseline import forecast_error, persistence_forecast
from skyledger.forecasting.models import require_nonzero_count
from skyledger.functions.measures import (
    finite_or_null,
    mean_absolute_error,
    mean_ignoring_nulls,
)
from skyledger.functions.times import cyclical_hour_features, hours_interval
from skyledger.operators.cleaning import (
    ROLLING_LOOKBACK_ROWS,
    add_rolling_mean,
    deduplicate_readings,
)
from skyledger.operators.features import get_scorable_rows
from skyledger.operators.keyed import get_latest_per_city
from skyledger.operators.lookup import LookupTable
from skyledger.operators.splits import Split
from skyledger.schemas import FEATURE_COLUMNS, LABEL_COLUMN

_COLUMNS = (*FEATURE_COLUMNS, LABEL_COLUMN)
# Singular values below this fraction of the largest one are treated as floating-point noise.
_RANK_TOLERANCE = 1e-13


def _mean_aggregates() -> list[Column]:
    """Return aggregate expressions for ``train_rows`` and the feature and label ``means``."""
    return [
        F.count("*").alias("train_rows"),
        F.array(*map(F.avg, _COLUMNS)).alias("means"),
    ]


def _scatter_matrix_aggregate(means: Sequence[float] | Column) -> Column:
    """Return an aggregate expression for the flattened upper triangle of the scatter matrix."""
    centred_cols = [F.col(name) - means[index] for index, name in enumerate(_COLUMNS)]
    pairs = combinations_with_replacement(centred_cols, 2)
    return F.array(*(F.sum(left * right) for left, right in pairs)).alias("scatter")


def _to_symmetric_matrices(upper_triangles: np.ndarray) -> np.ndarray:
    """Expand flattened upper triangles along the last axis into symmetric matrices."""
    row_indices, col_indices = np.triu_indices(len(_COLUMNS))
    matrices = np.empty((*upper_triangles.shape[:-1], len(_COLUMNS), len(_COLUMNS)))
    matrices[..., row_indices, col_indices] = matrices[
        ..., col_indices, row_indices
    ] = upper_triangles
    return matrices


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature, in ``FEATURE_COLUMNS`` order."""

    intercept: float | Column
    weights: Sequence[float] | Column

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LinearModel":
        """Fit by least squares, using the minimum-norm solution if features are collinear."""
        row_count, means = train_df.agg(*_mean_aggregates()).first()
        require_nonzero_count(row_count, "train")
        scatter = _to_symmetric_matrices(
            np.array(train_df.agg(_scatter_matrix_aggregate(means)).first().scatter)
        )
        weights = np.linalg.lstsq(
            scatter[:-1, :-1], scatter[:-1, -1], rcond=_RANK_TOLERANCE
        )[0]
        return cls(float(means[-1] - weights @ means[:-1]), weights.tolist())

    def prediction(self, **overrides: Column) -> Column:
        """Return the prediction expression, with ``overrides`` replacing features by name."""
        features = (overrides.get(name, F.col(name)) for name in FEATURE_COLUMNS)
        return sum(
            (value * self.weights[i] for i, value in enumerate(features)),
            self.intercept,
        )


def evaluate_per_city_models(
    split: Split, min_train_rows: int = 48, l2_penalty: float = 1.0
) -> DataFrame:
    """Fit a ridge regression per city and compare its test MAE with the persistence baseline."""

    @F.pandas_udf("intercept double, weights array<double>")
    def solve_ridge(means: pd.Series, upper_triangles: pd.Series) -> pd.DataFrame:
        city_means = np.stack(means)
        scatter = _to_symmetric_matrices(np.stack(upper_triangles))
        regularised_scatter = scatter[:, :-1, :-1] + l2_penalty * np.eye(
            len(FEATURE_COLUMNS)
        )
        weights = np.linalg.solve(regularised_scatter, scatter[:, :-1, -1:])[..., 0]
        intercepts = city_means[:, -1] - (weights * city_means[:, :-1]).sum(axis=1)
        return pd.DataFrame({"intercept": intercepts, "weights": list(weights)})

    city_stats = split.train.groupBy("city").agg(*_mean_aggregates())
    city_stats = LookupTable.of(
        city_stats.where(F.col("train_rows") >= min_train_rows), ["city"]
    )
    models_df = (
        city_stats.join(split.train)
        .groupBy("city")
        .agg(_scatter_matrix_aggregate(F.col("means")))
        .join(city_stats.rows, "city")
        .select("city", "train_rows", solve_ridge("means", "scatter").alias("model"))
    )
    city_model = LinearModel(F.col("model.intercept"), F.col("model.weights"))
    return (
        LookupTable.of(models_df, ["city"])
        .join(split.test)
        .groupBy("city", "train_rows")
        .agg(
            F.count("*").alias("test_rows"),
            mean_absolute_error(forecast_error(persistence_forecast())).alias(
                "baseline_mae"
            ),
            mean_absolute_error(forecast_error(city_model.prediction())).alias(
                "model_mae"
            ),
        )
        .withColumn("beats_baseline", F.col("model_mae") < F.col("baseline_mae"))
    )


def recursive_forecast(
    model: LinearModel, raw_df: DataFrame, steps: int = 24
) -> DataFrame:
    """Forecast ``steps`` hours ahead per city, using each prediction as input to the next step.

    Each forecast starts from the city's latest reading with no missing features. Humidity and wind
    are held constant.
    """

    def add_lag_features(df: DataFrame, city_window: WindowSpec) -> DataFrame:
        previous_temp = F.lag(finite_or_null("temperature_c")).over(
            city_window.orderBy("observed_at")
        )
        return add_rolling_mean(df, city_window).withColumn("previous_c", previous_temp)

    def append_prediction(acc: Column, elapsed_hours: Column) -> Column:
        recent_temps = [F.element_at(acc, index) for index in (-3, -2, -1)]
        next_temp = model.prediction(
            temperature_c=recent_temps[-1],
            temp_rolling_avg_c=mean_ignoring_nulls(*recent_temps),
            **cyclical_hour_features(
                F.col("observed_at") + hours_interval(elapsed_hours)
            ),
        )
        return F.array_append(acc, next_temp)

    history_df = (
        deduplicate_readings(raw_df)
        .with_neighbours(add_lag_features, ROLLING_LOOKBACK_ROWS)
        .rows
    )
    initial_temps = F.array("previous_c", "temperature_c", model.prediction())
    trajectory = F.aggregate(
        F.lit(list(range(1, steps))).cast("array<int>"),
        initial_temps,
        append_prediction,
    )
    forecasts_df = get_latest_per_city(get_scorable_rows(history_df)).select(
        "city",
        "observed_at",
        F.posexplode(F.slice(trajectory, 3, steps)).alias("index", "prediction"),
    )
    step = F.col("index") + 1
    forecast_at = F.col("observed_at") + hours_interval(step)
    return forecasts_df.select(
        "city", step.alias("step"), forecast_at.alias("forecast_at"), "prediction"
    )
