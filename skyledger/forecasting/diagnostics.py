"""Training data diagnostics: row counts per stage, feature drift and feature importance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.forecasting.models import get_feature_columns, fit_forest
from skyledger.operators.features import MEASURED_FEATURES, label_raw
from skyledger.operators.series import RunningAggregate, KeyedSeries
from skyledger.operators.splits import Split
from skyledger.schemas import LABEL_COLUMN, READING_KEY
from skyledger.sources.scratch import materialize

# Accuracy for percentile_approx: the cutoff's relative rank error is at most 1 / CUTOFF_ACCURACY.
CUTOFF_ACCURACY = 10_000


def count_rows_per_stage(raw_df: DataFrame) -> DataFrame:
    """Count the rows remaining at each stage, from the raw table to the train and test sets."""
    is_train = F.col("split") == "train"
    is_complete = F.col("complete")
    split_counts_df = Split.of(label_raw(raw_df)).rows.agg(
        F.count("*").alias("labelled"),
        F.count_if(is_train).alias("train"),
        F.count_if(~is_train).alias("test"),
        F.count_if(is_train & is_complete).alias("train_complete"),
        F.count_if(~is_train & is_complete).alias("test_complete"),
    )
    stage_counts_df = split_counts_df.select(
        raw_df.agg(F.count("*")).scalar().alias("raw"),
        raw_df.select(*READING_KEY)
        .distinct()
        .agg(F.count("*"))
        .scalar()
        .alias("cleaned"),
        "*",
    )
    return stage_counts_df.unpivot([], stage_counts_df.columns, "stage", "row_count")


def approx_split_cutoff(
    labelled_df: DataFrame, train_fraction: float = 0.8
) -> DataFrame:
    """Estimate the train/test cutoff timestamp (80/20 by default) without a global sort.

    Rows with the same timestamp always fall on the same side of the cutoff.
    """
    observed_at = F.col("observed_at")
    timestamps_df = materialize(
        labelled_df.where(observed_at.isNotNull()).select(observed_at)
    )
    cutoff = timestamps_df.agg(
        F.percentile_approx(observed_at, train_fraction, CUTOFF_ACCURACY).cast("string")
    )
    cutoff = F.lit(cutoff.first()[0]).cast("timestamp_ntz")
    return timestamps_df.agg(
        F.count("*").alias("labelled_rows"),
        cutoff.alias("cutoff"),
        F.count_if(observed_at <= cutoff).alias("train_rows"),
        F.count_if(observed_at > cutoff).alias("test_rows"),
    )


def compute_feature_drift(split: Split) -> DataFrame:
    """Compute train and test means and the exact Kolmogorov-Smirnov distance per measured column."""
    is_train = F.col("split") == "train"
    value = F.col("value")
    histogram_df = materialize(
        split.rows.where("complete")
        .unpivot("split", [*MEASURED_FEATURES, LABEL_COLUMN], "column_name", "value")
        .groupBy("column_name", "value")
        .agg(F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test"))
    )
    subsets = ("train", "test")
    cumulative_df = (
        KeyedSeries.of(histogram_df, "column_name", "value")
        .with_totals({f"{subset}_total": F.sum(subset) for subset in subsets})
        .with_running(
            {f"{subset}_so_far": RunningAggregate.sum(subset) for subset in subsets}
        )
        .rows
    )
    train_cdf, test_cdf = (
        F.try_divide(f"{subset}_so_far", f"{subset}_total") for subset in subsets
    )

    def summarise_column(name: str) -> Column:
        matches_column = F.col("column_name") == name
        means = [
            F.try_divide(
                F.sum(F.when(matches_column, value * F.col(subset))),
                F.sum(F.when(matches_column, F.col(subset))),
            )
            for subset in subsets
        ]
        return F.struct(
            F.lit(name).alias("column_name"),
            means[0].alias("train_mean"),
            means[1].alias("test_mean"),
            F.max(F.when(matches_column, F.abs(train_cdf - test_cdf))).alias(
                "distance"
            ),
        )

    summaries = F.array(*map(summarise_column, [*MEASURED_FEATURES, LABEL_COLUMN]))
    return cumulative_df.agg(summaries.alias("summaries")).select(F.inline("summaries"))


def compute_feature_importance(train_df: DataFrame) -> DataFrame:
    """Compute each feature's random forest importance and its correlation with the label."""
    model = fit_forest(train_df)
    features = get_feature_columns(model)
    importances = dict(
        zip(features, model.stages[-1].featureImportances.toArray(), strict=True)
    )
    ranked_features = sorted(features, key=lambda feature: -importances[feature])

    def summarise_feature(feature: str) -> Column:
        stddev_product = F.stddev_pop(feature) * F.stddev_pop(LABEL_COLUMN)
        has_variance = (F.min(feature) < F.max(feature)) & (
            F.min(LABEL_COLUMN) < F.max(LABEL_COLUMN)
        )
        correlation = F.when(
            has_variance,
            F.try_divide(F.covar_pop(feature, LABEL_COLUMN), stddev_product),
        )
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(features.index(feature) + 1).alias("position"),
            correlation.alias("label_correlation"),
            F.lit(float(importances[feature])).alias("importance"),
            F.lit(ranked_features.index(feature) + 1).alias("rank"),
        )

    summaries = F.array(*map(summarise_feature, features))
    return train_df.agg(summaries.alias("summaries")).select(F.inline("summaries"))
