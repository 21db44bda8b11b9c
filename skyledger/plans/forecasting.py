"""Plans that train, evaluate and apply models. Splits are chronological unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.forecasting import (
    baseline,
    clusters,
    diagnostics,
    linear,
    precipitation,
    registry,
    smoothing,
    training,
    validation,
)
from skyledger.forecasting.models import (
    fit_boosted_trees,
    fit_forest,
    load_model,
    predict,
    save_model,
)
from skyledger.jobs.cleaning import rebuild_cleaned
from skyledger.jobs.incremental import merge_readings
from skyledger.jobs.ingest import load_messages
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.features import (
    build_features_with_unlabelled,
    label_cleaned,
    label_raw,
)
from skyledger.operators.splits import Split
from skyledger.plans.features import build_features
from skyledger.plans.workspace import Workspace
from skyledger.schemas import CLEANED, LABEL_COLUMN, READING_KEY
from skyledger.sources.datasets import RecordedDataset
from skyledger.sources.scratch import materialize


def persistence_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline under both split rules."""
    return baseline.evaluate_persistence(build_features(spark, data_dir))


def baseline_error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the persistence baseline's error by city, hour of day and weather condition."""
    return baseline.persistence_error_breakdown(
        _build_split(spark, data_dir, with_codes=True).test
    )


def baseline_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the persistence baseline by lead time to the next reading."""
    return baseline.evaluate_persistence_by_lead_time(
        RecordedDataset(spark, data_dir).raw()
    )


def smoothing_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's smoothed level, damped trend and resulting forecast."""
    return smoothing.smoothing_forecast(RecordedDataset(spark, data_dir).raw())


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the history, train and save a random forest, and evaluate it against the baseline."""
    workspace = Workspace(spark)
    rebuild_cleaned(RecordedDataset(spark, data_dir).raw_table(), workspace.cleaned)
    return training.train_and_evaluate(workspace.cleaned, workspace.path("model"))


def train_positional_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the random forest on the cities held out by the positional split."""
    return training.evaluate_on_unseen_cities(build_features(spark, data_dir))


def forest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's prediction for every test row."""
    split = _build_validated_split(spark, data_dir)
    _, test_count = split.sizes
    return training.beside_truth(
        predict(fit_forest(split.train), split.test, test_count)
    )


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save gradient-boosted trees, and return their prediction for every test row."""
    split = _build_validated_split(spark, data_dir)
    model = fit_boosted_trees(split.train)
    save_model(model, Workspace(spark).path("model"))
    return training.beside_truth(predict(model, split.test))


def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a global linear model and return its prediction for every test row."""
    split = _build_validated_split(spark, data_dir)
    model = linear.LinearModel.fit(split.train)
    return training.beside_truth(
        split.test.withColumn("prediction", model.prediction())
    )


def per_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate per-city linear models against the persistence baseline."""
    return linear.evaluate_per_city_models(_build_split(spark, data_dir))


def recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next 24 hours by applying the linear model to its own predictions."""
    model = linear.LinearModel.fit(_build_split(spark, data_dir).train)
    return linear.recursive_forecast(model, RecordedDataset(spark, data_dir).raw())


def forecast_from_saved_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each city's next temperature with a reloaded model and compare with the original."""
    model_path = Workspace(spark).path("model")
    features_df = materialize(
        build_features_with_unlabelled(RecordedDataset(spark, data_dir).raw())
    )
    trained_model = fit_forest(
        Split(features_df.where(F.col(LABEL_COLUMN).isNotNull())).train
    )
    save_model(trained_model, model_path)
    forecasts_df = training.forecast_next(load_model(model_path), features_df)
    predictions_match = F.abs(F.col("prediction") - F.col("reloaded")) <= 1e-9
    return predict(
        trained_model, forecasts_df.withColumnRenamed("prediction", "reloaded")
    ).select(
        *READING_KEY,
        "temperature_c",
        "temp_rolling_avg_c",
        F.col("reloaded").alias("prediction"),
        predictions_match.alias("same_as_trained"),
    )


def monitor_saved_model(
    spark: SparkSession,
    data_dir: str,
    max_depth: int = 8,
    since: str = "2024-04-01 00:00",
) -> DataFrame:
    """Save a random forest trained on the history and evaluate it hourly on the topic's data."""
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    cleaned_table = workspace.reading_table(
        "cleaned", CLEANED, clean_readings(dataset.raw()), dataset.raw()
    )
    train_df = Split.of(label_cleaned(cleaned_table.read())).train
    save_model(fit_forest(train_df, max_depth), workspace.path("model"))

    quarantine = workspace.state.rejected_messages
    load_messages(
        dataset.messages(), workspace.raw, quarantine, clock=F.col("published_at")
    )
    merge_readings(cleaned_table, workspace.raw.read())
    cleaned_table.fold()
    return training.monitor_by_hour(
        load_model(workspace.path("model")), cleaned_table.read(), since
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random forest's feature importances."""
    return diagnostics.compute_feature_importance(_build_split(spark, data_dir).train)


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest against the persistence baseline over four walk-forward folds."""
    return validation.walk_forward_backtest(_build_split(spark, data_dir))


def tune_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the random forest's depth on a validation period and save the refitted model."""
    return validation.tune_forest(
        _build_split(spark, data_dir), Workspace(spark).path("model")
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the random forest's prediction and 90% prediction interval for every test row."""
    return validation.forecast_intervals(_build_split(spark, data_dir))


def retrain_and_promote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register a champion fit on the older half of the train set, then a challenger on all of it."""
    split = _build_validated_split(spark, data_dir)
    model_registry = registry.ModelRegistry(spark, Workspace(spark).path("models"))
    train_split = Split(split.train)
    half_count = train_split.count // 2
    model_registry.put_in_use(
        model_registry.add(
            fit_forest(train_split.complete_between(0, half_count)),
            half_count,
            split.test,
        )
    )
    return registry.retrain_and_promote(split, model_registry)


def precipitation_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of precipitation at the next reading for every test row."""
    return precipitation.forecast_precipitation(
        _build_split(spark, data_dir, with_codes=True)
    )


def climate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the cities into five clusters by climate."""
    return clusters.cluster_cities_by_climate(RecordedDataset(spark, data_dir).raw())


def _build_split(spark: SparkSession, data_dir: str, with_codes: bool = False) -> Split:
    return Split.of(label_raw(RecordedDataset(spark, data_dir).raw(), with_codes))


def _build_validated_split(spark: SparkSession, data_dir: str) -> Split:
    split = _build_split(spark, data_dir)
    training.checked_sizes(split)
    return split
