"""Damped-trend exponential smoothing, used as a second baseline for the models.

The recurrence spans a city's whole series, but it is linear. A slice's final state equals its final
state when smoothed independently, plus a power of the transition matrix times the error in its
initial state. The slices of a skewed city are therefore smoothed in parallel, their true initial
states are propagated from one summary row per slice, and a second parallel pass gives exact values.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.operators.cleaning import temperatures
from skyledger.operators.series import SLICE_COLUMN
from skyledger.schemas import DOUBLE, READING_KEY, build_schema

LEVEL_GAIN = 0.9
TREND_GAIN = 0.5
DAMPING = 0.8


def smoothing_forecast(raw: DataFrame) -> DataFrame:
    """Compute the ``level``, ``trend`` and one-step-ahead ``forecast_c`` at each reading."""
    series = temperatures(raw)
    readings = series.rows.select(*series.slice_key, "observed_at", "temperature_c")
    # With these defaults, the first reading sets the level to its temperature and the trend to 0.
    default_state = {"start_level": F.col("temperature_c"), "start_trend": F.lit(0.0)}
    initialized = readings.withColumns(default_state)
    if series.is_sliced:
        initial_states = _compute_initial_states(
            _smooth_slices(initialized.where(series.is_heavy), series.slice_key)
        )
        state_columns = {
            name: F.coalesce(name, default) for name, default in default_state.items()
        }
        initialized = readings.join(
            initial_states, series.slice_key, "left"
        ).withColumns(state_columns)

    forecast = F.col("level") + DAMPING * F.col("trend")
    return _smooth_slices(initialized, series.slice_key).select(
        *READING_KEY, "temperature_c", "level", "trend", forecast.alias("forecast_c")
    )


def _update_state(
    level: float, trend: float, temperature: float
) -> tuple[float, float]:
    """Return the level and trend updated with one reading."""
    forecast = level + DAMPING * trend
    correction = LEVEL_GAIN * (temperature - forecast)
    return forecast + correction, DAMPING * trend + TREND_GAIN * correction


def _transition_matrix() -> np.ndarray:
    """Return the matrix that advances the state one step, excluding the new reading's term."""
    return np.array([_update_state(1, 0, 0), _update_state(0, 1, 0)]).T


def _segmented_scan(
    is_start: np.ndarray, initial_states: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the state after each row, resetting to ``initial_states`` where ``is_start`` is set.

    The stride doubles on each pass, so the number of passes is logarithmic in the segment length.
    """
    states = np.column_stack(
        _update_state(*np.where(is_start, initial_states.T, 0.0), values)
    )
    indices = np.arange(len(is_start))
    offset_in_segment = indices - np.maximum.accumulate(np.where(is_start, indices, 0))
    transition, stride = _transition_matrix(), 1
    while len(rows := np.flatnonzero(offset_in_segment >= stride)):
        states[rows] += states[rows - stride] @ transition.T
        transition = transition @ transition
        stride = 2 * stride
    return states


def _smooth_slices(df: DataFrame, slice_key: Sequence[str]) -> DataFrame:
    """Smooth each slice from the initial state on its first row, one Arrow batch at a time."""

    def smooth_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_state = np.zeros(2)
        for batch in batches:
            is_start = batch["opens"].to_numpy(zero_copy_only=False)
            initial_states = np.column_stack(
                [batch["start_level"], batch["start_trend"]]
            )
            if not is_start[0]:
                is_start[0], initial_states[0] = True, last_state
            states = _segmented_scan(
                is_start, initial_states, batch["temperature_c"].to_numpy()
            )
            last_state, (levels, trends) = states[-1], map(pa.array, states.T)
            yield batch.append_column("level", levels).append_column("trend", trends)

    is_first_row = (
        F.row_number().over(Window.partitionBy(*slice_key).orderBy("observed_at")) == 1
    )
    sorted_df = df.withColumn("opens", is_first_row).sortWithinPartitions(
        *slice_key, "observed_at"
    )
    return sorted_df.mapInArrow(
        smooth_partition, build_schema(sorted_df.schema, level=DOUBLE, trend=DOUBLE)
    )


def _compute_initial_states(first_pass: DataFrame) -> DataFrame:
    """Derive each slice's true initial state from the independently smoothed slices."""

    def propagate_states(slices: pd.DataFrame) -> pd.DataFrame:
        slices = slices.sort_values(SLICE_COLUMN)
        states = [np.array([slices["opening"].iloc[0], 0.0])]
        for length, first_value, *end_state in slices[
            ["length", "opening", "level", "trend"]
        ].to_numpy():
            transition = np.linalg.matrix_power(_transition_matrix(), int(length))
            states.append(end_state + transition @ (states[-1] - [first_value, 0.0]))
        levels, trends = np.array(states[:-1]).T
        return slices[["city", SLICE_COLUMN]].assign(
            start_level=levels, start_trend=trends
        )

    slice_summaries = first_pass.groupBy("city", SLICE_COLUMN).agg(
        F.count("*").alias("length"),
        F.min_by("temperature_c", "observed_at").alias("opening"),
        F.max_by("level", "observed_at").alias("level"),
        F.max_by("trend", "observed_at").alias("trend"),
    )
    schema = f"city string, {SLICE_COLUMN} int, start_level double, start_trend double"
    return slice_summaries.groupBy("city").applyInPandas(propagate_states, schema)
