"""Backtesting, depth tuning and prediction intervals. Models train only on earlier rows."""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.forecasting.baseline import forecast_error
from skyledger.forecasting.models import (
    FOREST_MAX_DEPTH,
    fit_forest,
    fit_forest_per_depth,
    fit_forests,
    predict,
    require_nonzero_count,
    save_model,
)
from skyledger.forecasting.training import checked_sizes, scores
from skyledger.operators.ranking import RankIndex
from skyledger.operators.splits import Split
from skyledger.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LABEL_COLUMN,
    LONG,
    READING_KEY,
    build_schema,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import create_local_df

TUNING_SCHEMA = build_schema(
    max_depth=INT,
    fit_rows=LONG,
    validation_rows=LONG,
    baseline_mae=DOUBLE,
    validation_mae=DOUBLE,
    chosen=BOOLEAN,
    test_mae=DOUBLE,
)


def walk_forward_backtest(split: Split, folds: int = 4) -> DataFrame:
    """Backtest on equal-sized chronological folds, fitting each forest on all earlier rows."""
    boundaries = [split.count * i // (folds + 1) for i in range(1, folds + 2)]
    train_sets = [split.complete_between(0, end) for end in boundaries[:-1]]
    test_sets = [
        split.complete_between(start, end) for start, end in pairwise(boundaries)
    ]
    train_sizes = [
        require_nonzero_count(train.count(), "train") for train in train_sets
    ]
    for test in test_sets:
        require_nonzero_count(test.count(), "test")

    models = fit_forests((train, FOREST_MAX_DEPTH) for train in train_sets)
    results = (
        scores(predict(model, test)).select(
            F.lit(fold).alias("fold"),
            F.lit(train_rows).cast("long").alias("train_rows"),
            "test_rows",
            test.agg(F.min("observed_at")).scalar().alias("test_start"),
            "baseline_mae",
            "model_mae",
            "beats_baseline",
        )
        for fold, (model, train_rows, test) in enumerate(
            zip(models, train_sizes, test_sets, strict=True), 1
        )
    )
    return reduce(DataFrame.union, results)


def tune_forest(
    split: Split, model_path: str, depths: tuple[int, ...] = (4, 6, 8)
) -> DataFrame:
    """Tune the depth on the last 20% of the training set, refit on all of it, and save the model.

    The test set is scored only once, after the depth is selected.
    """
    checked_sizes(split)
    validation_split = Split(split.train)
    sizes = checked_sizes(validation_split)
    candidates = fit_forest_per_depth(validation_split.train, depths)
    trials = {
        depth: scores(predict(candidate, validation_split.test)).first()
        for depth, candidate in zip(depths, candidates, strict=True)
    }
    best_depth = min(depths, key=lambda depth: (trials[depth].model_mae, depth))

    model = fit_forest(split.train, best_depth)
    save_model(model, model_path)
    test_mae = {best_depth: scores(predict(model, split.test)).first().model_mae}
    rows = [
        (
            depth,
            *sizes,
            trial.baseline_mae,
            trial.model_mae,
            depth == best_depth,
            test_mae.get(depth),
        )
        for depth, trial in trials.items()
    ]
    return create_local_df(split.test.sparkSession, rows, TUNING_SCHEMA)


def forecast_intervals(split: Split, coverage_pct: int = 90) -> DataFrame:
    """Forecast the test set with prediction intervals that target ``coverage_pct`` coverage.

    Uses split conformal prediction: the margin is an exact quantile of the forest's absolute errors
    on the last 20% of the training set, which is held out for calibration.
    """
    checked_sizes(split)
    calibration_split = Split(split.train)
    model = fit_forest(calibration_split.train)

    prediction = F.col("prediction")
    errors = predict(model, calibration_split.test).withColumn(
        "error", F.abs(forecast_error(prediction))
    )
    sort_columns = ["error", *READING_KEY]
    error_bucket = F.floor(F.log1p("error") * 100)
    rank_index = RankIndex(
        materialize(errors.select(*sort_columns)), sort_columns, error_bucket
    )
    rank = (rank_index.count * coverage_pct + 99) // 100
    margin = rank_index.values_at(rank - 1)["error"]

    lower = prediction - margin
    upper = prediction + margin
    return predict(model, split.test).select(
        *READING_KEY,
        LABEL_COLUMN,
        prediction,
        lower.alias("lower_c"),
        upper.alias("upper_c"),
        F.col(LABEL_COLUMN).between(lower, upper).alias("covered"),
    )
