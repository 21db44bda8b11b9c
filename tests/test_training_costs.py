"""Sort and shuffle costs of the pipeline from raw readings to forecasts."""

from skyledger.operators.cleaning import clean_readings
from skyledger.operators.features import label_cleaned, label_raw
from skyledger.plans.forecasting import forecast_from_saved_model
from skyledger.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.execution import executed_plans


def test_cleaning_and_labelling_share_one_sort(odd):
    assert (
        label_raw(odd.raw())
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("Sort [")
        == 1
    )


def test_label_raw_matches_label_cleaned(odd, at_either_size):
    cleaned_df = materialize(clean_readings(odd.raw()))
    assert not cleaned_df.where("city IS NOT NULL AND observed_at IS NULL").isEmpty()
    assert_same_rows(label_raw(odd.raw()), label_cleaned(cleaned_df))


def test_training_and_forecasting_clean_history_once(spark, odd):
    with executed_plans(spark) as plans:
        forecasts = forecast_from_saved_model(spark, odd.folder).collect()
    assert forecasts and all(row.same_as_trained for row in forecasts)
    assert sum("avg(temperature_c" in plan for plan in plans) == 1
