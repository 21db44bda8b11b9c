"""Tests for how the precipitation model partitions its training data."""

from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.forecasting import models, precipitation


def test_large_training_partition_is_repartitioned_before_fit(spark, monkeypatch):
    train_df = spark.range(0, 2000, 1, 1).selectExpr(
        "'Aster' AS city",
        "id AS observed_at",
        "61 AS weather_code",
        "0 AS next_weather_code",
    )
    monkeypatch.setattr(models, "MOST_ROWS_PER_TASK", 250)
    with mock.patch.object(
        precipitation, "fit", side_effect=InterruptedError
    ) as mock_fit:
        with pytest.raises(InterruptedError):
            precipitation.forecast_precipitation(mock.Mock(train=train_df))
    partition_sizes = dict(
        mock_fit.call_args.args[1].groupBy(F.spark_partition_id()).count().collect()
    )
    assert sum(partition_sizes.values()) == 2000
    assert max(partition_sizes.values()) < 350
