"""Model registry that tracks saved random forests, their metrics and the active model."""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from skyledger.forecasting.models import (
    FOREST_MAX_DEPTH,
    get_feature_columns,
    fit_forest,
    load_model,
    predict,
    save_model,
)
from skyledger.operators.splits import Split
from skyledger.schemas import BOOLEAN, DOUBLE, LONG, STRING, build_schema
from skyledger.sources import files
from skyledger.sources.tables import create_local_df

MODEL_COMPARISON_SCHEMA = build_schema(
    candidate=STRING,
    train_rows=LONG,
    test_rows=LONG,
    baseline_mae=DOUBLE,
    mae=DOUBLE,
    in_use=BOOLEAN,
)
