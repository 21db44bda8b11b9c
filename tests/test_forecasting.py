"""Tests for model accuracy on held-out rows and parity with NumPy reference fits where available."""

import math
from datetime import timedelta
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.forecasting import validation
from skyledger.forecasting.linear import LinearModel, recursive_forecast
from skyledger.forecasting.models import (
    get_feature_columns,
    fit_forest,
    load_model,
    predict,
    save_model,
)
from skyledger.operators.features import label_raw
from skyledger.operators.splits import Split
from skyledger.plans import forecasting as plans
from skyledger.schemas import CLEANED, FEATURE_COLUMNS, LABEL_COLUMN, READING_KEY
from skyledger.sources import files
from tests.comparison import assert_same_rows, query_reference_pdf, query_reference_rows


@pytest.fixture(scope="module")
def complete(small):
    return query_reference_pdf(small.folder, "complete_rows").sort_values("position")


@pytest.fixture(scope="module")
def train(complete):
    return complete[complete.split == "train"]


@pytest.fixture(scope="module")
def held_out(complete):
    return complete[complete.split == "test"]


@pytest.fixture(scope="module")
def odd_split(odd):
    return Split.of(label_raw(odd.raw()))


@pytest.fixture(scope="module")
def odd_forest(odd_split):
    return fit_forest(odd_split.train, max_depth=3)


def run(plan, dataset):
    return plan(dataset.spark, dataset.folder)


def fit_reference_ridge(train_pdf, penalty):
    """Fit ridge regression by least squares on an augmented design matrix and return a predictor."""
    inputs = train_pdf[list(FEATURE_COLUMNS)].to_numpy()
    labels = train_pdf[LABEL_COLUMN].to_numpy()
    design = np.vstack(
        [
            inputs - inputs.mean(axis=0),
            math.sqrt(penalty) * np.eye(len(FEATURE_COLUMNS)),
        ]
    )
    targets = np.concatenate([labels - labels.mean(), np.zeros(len(FEATURE_COLUMNS))])
    weights = np.linalg.lstsq(design, targets, rcond=1e-10)[0]
    return (
        lambda pdf: (pdf[list(FEATURE_COLUMNS)] - inputs.mean(axis=0)) @ weights
        + labels.mean()
    )


def test_forest_beats_persistence_baseline(small, train, held_out):
    metrics = run(plans.train_and_evaluate, small).first()
    labelled_count = len(query_reference_rows(small.folder, "build_features"))
    assert metrics[:3] == (
        len(train),
        len(held_out),
        labelled_count - len(train) - len(held_out),
    )
    assert metrics.baseline_mae == round(held_out.error.abs().mean(), 3)
    assert metrics.model_mae < min(metrics.baseline_mae, metrics.model_rmse)
    assert metrics.beats_baseline


@pytest.mark.parametrize("plan", [plans.forest_predictions, plans.boosted_forecast])
def test_tree_models_score_all_test_rows_and_beat_persistence_baseline(
    plan, small, held_out
):
    result = (
        run(plan, small)
        .toPandas()
        .merge(held_out, on=[*READING_KEY, LABEL_COLUMN], validate="1:1")
    )
    assert len(result) == len(held_out)
    assert (result.baseline == result.temperature_c).all()
    assert (
        result.prediction - result[LABEL_COLUMN]
    ).abs().mean() < held_out.error.abs().mean()


def test_seeded_forest_is_independent_of_row_order(odd_split, odd_forest):
    refit_model = fit_forest(
        odd_split.train.repartition(3).sortWithinPartitions(LABEL_COLUMN), max_depth=3
    )
    assert_same_rows(
        predict(refit_model, odd_split.test), predict(odd_forest, odd_split.test)
    )
    assert get_feature_columns(refit_model) == list(FEATURE_COLUMNS)


def test_reloaded_forest_forecasts_from_latest_valid_reading_per_city(odd):
    result = run(plans.forecast_from_saved_model, odd)
    query = """
        SELECT city, max(observed_at), true FROM it
        WHERE city IS NOT NULL AND observed_at IS NOT NULL
            AND isfinite(temperature_c + humidity_pct + wind_speed_kmh + temp_rolling_avg_c)
        GROUP BY city
    """
    expected = query_reference_rows(odd.folder, "clean_observations", query)
    assert_same_rows(result.select(*READING_KEY, "same_as_trained"), expected)


def test_save_model_overwrites_existing_model_but_not_other_files(tmp_path, odd_forest):
    for _ in range(2):
        save_model(odd_forest, str(tmp_path / "model"))
    with pytest.raises(FileExistsError):
        save_model(odd_forest, str(tmp_path))
    assert get_feature_columns(load_model(str(tmp_path / "model"))) == list(
        FEATURE_COLUMNS
    )


def test_feature_importance_ranks_current_temperature_first(small, train):
    result = run(plans.feature_importance, small).toPandas().sort_values("position")
    assert list(result.feature) == list(FEATURE_COLUMNS)
    assert np.allclose(
        result.label_correlation,
        train[list(FEATURE_COLUMNS)].corrwith(train[LABEL_COLUMN]),
    )
    assert result.importance.sum() == pytest.approx(1)
    assert list(result["rank"]) == list(
        result.importance.rank(ascending=False, method="first")
    )
    assert result["rank"].iloc[0] == 1


def test_backtest_folds_evaluate_on_rows_after_training_window(small, complete):
    labelled_count = len(query_reference_rows(small.folder, "build_features"))
    folds = run(plans.walk_forward_backtest, small).collect()
    assert sorted(row.fold for row in folds) == [1, 2, 3, 4]
    for row in folds:
        start = labelled_count * row.fold // 5
        end = labelled_count * (row.fold + 1) // 5
        test_pdf = complete[complete.position.between(start, end - 1)]
        assert row[1:4] == (
            (complete.position < start).sum(),
            len(test_pdf),
            test_pdf.observed_at.min(),
        )
        assert row.baseline_mae == pytest.approx(test_pdf.error.abs().mean())
        assert row.model_mae < 1.5 * row.baseline_mae


def test_tuning_selects_depth_with_lowest_validation_mae(small, train):
    trials = run(plans.tune_forest, small).collect()
    split_index = len(train) * 4 // 5
    assert [trial.max_depth for trial in trials] == [4, 6, 8]
    for trial in trials:
        assert (trial.fit_rows, trial.validation_rows) == (
            split_index,
            len(train) - split_index,
        )
        assert trial.baseline_mae == pytest.approx(
            train.error.iloc[split_index:].abs().mean()
        )
        is_best = trial.validation_mae == min(other.validation_mae for other in trials)
        assert trial.chosen == is_best == (trial.test_mae is not None)


def test_prediction_intervals_have_about_90_percent_coverage(small, held_out):
    result = run(plans.forecast_intervals, small).toPandas()
    assert len(result) == len(held_out)
    assert np.ptp(result.upper_c - result.lower_c) < 1e-9
    assert (
        result.covered == result[LABEL_COLUMN].between(result.lower_c, result.upper_c)
    ).all()
    assert 0.82 < result.covered.mean() < 0.97


def test_interval_margin_is_exact_quantile_of_calibration_errors(odd, odd_split):
    # Mock the forest with an expression that gives every row a distinct error.
    prediction_expr = "1000 * hour_sin + 77 * hour_cos + 3.14159 * humidity_pct"
    model = mock.Mock(
        transform=lambda df: df.withColumn("prediction", F.expr(prediction_expr))
    )
    with mock.patch.object(validation, "fit_forest", return_value=model):
        first_row = validation.forecast_intervals(odd_split).first()
    train_pdf = query_reference_pdf(odd.folder, "complete_rows").query(
        "split == 'train'"
    )
    calibration_pdf = train_pdf.sort_values("position").iloc[len(train_pdf) * 4 // 5 :]
    errors = np.sort(
        (calibration_pdf.eval(prediction_expr) - calibration_pdf[LABEL_COLUMN]).abs()
    )
    assert first_row.upper_c - first_row.prediction == pytest.approx(
        errors[math.ceil(0.9 * len(errors)) - 1]
    )


def test_candidate_with_lowest_mae_is_promoted(small, train):
    rows = run(plans.retrain_and_promote, small).collect()
    train_sizes = {"persistence": 0, "saved": len(train) // 2, "retrained": len(train)}
    assert {row.candidate: row.train_rows for row in rows} == train_sizes
    assert [row for row in rows if row.in_use] == [min(rows, key=lambda row: row.mae)]


def test_linear_model_matches_ordinary_least_squares(small, train, held_out):
    expected = held_out.assign(prediction=fit_reference_ridge(train, penalty=0))[
        [*READING_KEY, "prediction"]
    ]
    result = (
        run(plans.linear_forecast, small)
        .toPandas()
        .merge(expected, on=list(READING_KEY))
    )
    assert len(result) == len(held_out)
    assert np.allclose(result.prediction_x, result.prediction_y, rtol=0, atol=1e-8)


def test_collinear_features_get_minimum_norm_weights(odd_split):
    collinear_columns = {
        "humidity_pct": F.lit(0.1),
        "wind_speed_kmh": 2 * F.col("temperature_c"),
    }
    collinear_df = odd_split.train.withColumns(collinear_columns)
    model = LinearModel.fit(collinear_df)
    result = odd_split.test.withColumn("prediction", model.prediction()).toPandas()
    assert np.allclose(
        result.prediction,
        fit_reference_ridge(collinear_df.toPandas(), penalty=0)(result),
    )


def test_per_city_models_match_reference_ridge(small, train, held_out, at_either_size):
    expected = []
    for city, city_test in held_out.groupby("city"):
        city_train = train[train.city == city]
        if len(city_train) >= 48:
            baseline_mae = float(city_test.error.abs().mean())
            model_mae = float(
                (
                    fit_reference_ridge(city_train, penalty=1)(city_test)
                    - city_test[LABEL_COLUMN]
                )
                .abs()
                .mean()
            )
            expected.append(
                (
                    city,
                    len(city_train),
                    len(city_test),
                    baseline_mae,
                    model_mae,
                    model_mae < baseline_mae,
                )
            )
    assert_same_rows(run(plans.per_city_models, small), expected, tolerance=1e-8)


def test_recursive_forecast_uses_previous_predictions_as_inputs(odd, at_either_size):
    model = LinearModel(0.5, [0.7, 0.01, -0.02, 0.2, 1.0, -1.0])
    cleaned_pdf = query_reference_pdf(odd.folder, "clean_observations")
    expected = []
    for city, city_pdf in cleaned_pdf.sort_values(
        "observed_at", na_position="first"
    ).groupby("city"):
        is_valid = (
            np.isfinite(city_pdf[list(FEATURE_COLUMNS[:4])]).all(axis=1)
            & city_pdf.observed_at.notna()
        )
        if not is_valid.any():
            continue
        city_pdf = city_pdf.iloc[: np.flatnonzero(is_valid)[-1] + 1]
        latest, temperatures = city_pdf.iloc[-1], list(city_pdf.temperature_c)
        rolling_avg = latest.temp_rolling_avg_c
        timestamp = latest.observed_at.to_pydatetime()
        for step in range(1, 25):
            hour_features = math.sin(math.tau * timestamp.hour / 24), math.cos(
                math.tau * timestamp.hour / 24
            )
            inputs = (
                temperatures[-1],
                latest.humidity_pct,
                latest.wind_speed_kmh,
                rolling_avg,
                *hour_features,
            )
            temperatures.append(float(model.intercept + np.dot(model.weights, inputs)))
            rolling_avg = np.mean(
                [value for value in temperatures[-3:] if np.isfinite(value)]
            )
            timestamp += timedelta(hours=1)
            expected.append((city, step, timestamp, temperatures[-1]))
    assert_same_rows(recursive_forecast(model, odd.raw()), expected)


def test_exponential_smoothing_matches_sequential_reference(odd, at_either_size):
    query = """
        SELECT city, observed_at, temperature_c FROM it
        WHERE temperature_c IS NOT NULL ORDER BY observed_at
    """
    expected, states = [], {}
    for city, timestamp, value in query_reference_rows(odd.folder, "readings", query):
        level, trend = value, 0.0
        if city in states:
            prev_level, prev_trend, prev_forecast = states[city]
            level = 0.9 * value + 0.1 * prev_forecast
            trend = 0.5 * (level - prev_level) + 0.4 * prev_trend
        states[city] = level, trend, level + 0.8 * trend
        expected.append((city, timestamp, value, *states[city]))
    assert_same_rows(run(plans.smoothing_forecast, odd), expected)


def test_precipitation_probability_beats_base_rate(small, held_out):
    cleaned_pdf = query_reference_pdf(small.folder, "clean_observations").sort_values(
        "observed_at"
    )
    codes = {
        "wet_now": cleaned_pdf.weather_code,
        "wet_next": cleaned_pdf.groupby("city").weather_code.shift(-1),
    }
    expected = (
        cleaned_pdf[list(READING_KEY)]
        .assign(**codes)
        .dropna()
        .merge(held_out[list(READING_KEY)])
    )
    expected = expected.assign(
        **{name: expected[name].between(51, 99) for name in codes}
    )
    result = run(plans.precipitation_forecast, small).toPandas()
    assert_same_rows(
        result[expected.columns].itertuples(index=False),
        expected.itertuples(index=False),
    )
    assert result.probability.between(0, 1).all()
    assert ((result.probability - result.wet_next) ** 2).mean() < result.wet_next.var(
        ddof=0
    )
