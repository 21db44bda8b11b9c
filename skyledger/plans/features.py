"""Plans for feature engineering, labelling and train/test splits."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.forecasting import diagnostics
from skyledger.operators import as_known, timelines
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.features import TRAINING_COLUMNS, label_raw
from skyledger.operators.ranking import add_global_row_number
from skyledger.operators.splits import Split, SplitRule, assign_splits
from skyledger.schemas import READING_KEY
from skyledger.sources.datasets import RecordedDataset


def build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training rows: six features, labelled with the next reading's temperature."""
    return label_raw(RecordedDataset(spark, data_dir).raw())


def series_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned table's training columns with a global row number by city and time."""
    training_df = clean_readings(RecordedDataset(spark, data_dir).raw()).select(
        *TRAINING_COLUMNS
    )
    numbered_df, _ = add_global_row_number(training_df, READING_KEY)
    return numbered_df


def split_chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a position and split, holding out the last 20% by time."""
    return assign_splits(build_features(spark, data_dir), SplitRule.CHRONOLOGICAL)


def split_positional(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each training row a position and split, holding out the last 20% in city order."""
    return assign_splits(build_features(spark, data_dir), SplitRule.POSITIONAL)


def approx_split_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cutoff timestamp that splits the training rows roughly 80/20."""
    return diagnostics.approx_split_cutoff(build_features(spark, data_dir))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows remaining at each stage from the raw table to the train and test sets."""
    return diagnostics.count_rows_per_stage(RecordedDataset(spark, data_dir).raw())


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature and label drift between the training and test periods."""
    return diagnostics.compute_feature_drift(Split.of(build_features(spark, data_dir)))


def rolling_mean_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data leakage where the training rolling mean differs from its point-in-time value."""
    return as_known.point_in_time_rolling_mean(RecordedDataset(spark, data_dir).raw())


def trailing_day_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 24-hour temperature statistics for each reading."""
    return timelines.compute_trailing_day_stats(RecordedDataset(spark, data_dir).raw())


def hourly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each city's temperatures to a regular hourly grid."""
    return timelines.resample_hourly(RecordedDataset(spark, data_dir).raw())


def horizon_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each reading with the temperatures measured 1, 6 and 24 hours later."""
    return timelines.add_horizon_labels(RecordedDataset(spark, data_dir).raw())
