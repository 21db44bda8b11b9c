"""Tests for random forests on data too large for MLlib to cache, simulated by lowering the limit."""

from unittest import mock

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from skyledger.forecasting import models
from skyledger.schemas import FEATURE_COLUMNS, LABEL_COLUMN, READING_KEY
from skyledger.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.execution import count_rows_read_and_shuffled


@pytest.fixture(autouse=True)
def too_large_to_cache(monkeypatch):
    monkeypatch.setattr(models, "MOST_CACHED_ROWS", 0)
    monkeypatch.setattr(
        RandomForestRegressor, "_fit", mock.Mock(side_effect=MemoryError)
    )


@pytest.fixture(scope="module")
def rows(spark):
    features = {
        name: F.round(F.rand(seed) * 20) for seed, name in enumerate(FEATURE_COLUMNS)
    }
    keys = {
        "city": F.col("id").cast("string"),
        "observed_at": F.lit(None).cast("timestamp_ntz"),
    }
    label = F.expr(
        "temperature_c + if(wind_speed_kmh > 12, -6, 0) + hour_cos / 4"
    ) + F.randn(9)
    return materialize(
        spark.range(0, 1500, 1, 2).withColumns(features | keys | {LABEL_COLUMN: label})
    )


def predict_with_reference_tree(features, labels, weights, depth):
    """Return per-row predictions from a regression tree fitted by exhaustive split search."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    predictions = np.full(len(labels), np.average(labels, weights=weights))
    left_masks = [
        column <= threshold
        for column in features.T
        for threshold in np.unique(column[weights > 0])[:-1]
    ]
    if depth and left_masks:
        best_left = min(
            left_masks, key=lambda mask: squared_error(mask) + squared_error(~mask)
        )
        for mask in (best_left, ~best_left):
            predictions[mask] = predict_with_reference_tree(
                features[mask], labels[mask], weights[mask], depth - 1
            )
    return predictions


def test_large_forests_fitted_together_are_independent_of_row_order(rows):
    train_dfs = rows, rows.repartition(3), rows.withColumn(LABEL_COLUMN, F.lit(0.1))
    base_model, shuffled_model, constant_model = models.fit_forests(
        (train_df, 2) for train_df in train_dfs
    )
    assert_same_rows(
        models.predict(shuffled_model, rows), models.predict(base_model, rows)
    )
    assert constant_model.stages[-1].totalNumNodes == models.FOREST_NUM_TREES


def test_deeper_tree_levels_read_blocks_instead_of_individual_rows(spark, rows):
    shallow_rows_read, _ = count_rows_read_and_shuffled(
        spark, lambda: models.fit_forest(rows, max_depth=1)
    )
    deep_rows_read, _ = count_rows_read_and_shuffled(
        spark, lambda: models.fit_forest(rows, max_depth=2)
    )
    assert deep_rows_read - shallow_rows_read < rows.count()


def test_predict_sorts_rows_by_temperature_without_changing_predictions(rows):
    model = models.fit_forest(rows, max_depth=1)
    predictions_df = models.predict(model, rows.coalesce(1))
    temperatures = [row.temperature_c for row in predictions_df.collect()]
    assert temperatures == sorted(temperatures)
    assert_same_rows(predictions_df, model.transform(rows).drop("features"))


def test_batch_prediction_on_large_input_matches_mllib_exactly(rows):
    model = models.fit_forest(rows, max_depth=3)
    large_row_count = models.MAX_UNBINNED_ROWS + 1
    on_threshold_df = rows.withColumns(
        {name: F.col(name) + 0.5 for name in FEATURE_COLUMNS}
    )
    combined_df = rows.union(on_threshold_df).repartition(5, "temperature_c")
    expected = model.transform(combined_df).drop("features").collect()
    with mock.patch.object(model, "transform", side_effect=AssertionError):
        assert set(
            models.predict(model, combined_df, large_row_count).collect()
        ) == set(expected)
        null_feature_df = rows.withColumn("hour_sin", F.lit(None).cast("double"))
        with pytest.raises(PythonException, match="lacks a feature"):
            models.predict(model, null_feature_df, large_row_count).collect()
