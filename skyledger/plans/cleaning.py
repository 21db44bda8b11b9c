"""Plans for full and incremental builds of the cleaned table, and for table maintenance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import is_distinct_from
from skyledger.functions.times import date_of
from skyledger.jobs.cleaning import rebuild_cleaned
from skyledger.jobs.compaction import append_by_hour, compact, file_inventory
from skyledger.jobs.incremental import (
    correct_names,
    daily_batches,
    merge_readings,
    refresh_training_rows,
    revise,
)
from skyledger.jobs.ingest import load_messages
from skyledger.operators.cleaning import (
    get_changes_since,
    clean_readings,
    deduplicate_readings,
    preview_cleaned,
    loaded_before,
)
from skyledger.operators.features import label_cleaned
from skyledger.operators.keyed import join_on_key
from skyledger.operators.sieve import BloomFilter
from skyledger.plans.workspace import Workspace
from skyledger.reports.quality import content_by_day, unlisted_city_names
from skyledger.schemas import (
    CLEANED,
    LABEL_COLUMN,
    LABELLED,
    RAW,
    READING_KEY,
    VALUE_COLUMNS,
)
from skyledger.sources.datasets import RecordedDataset
from skyledger.sources.scratch import materialize
from skyledger.sources.updatable import MergeOnReadTable

_CLEANED_CHANGE_COLUMNS = {
    "replaced": [*VALUE_COLUMNS, "ingested_at"],
    "revised": ["temp_rolling_avg_c"],
}


def dedup_earliest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the raw table, keeping the earliest ingested row for each reading."""
    return deduplicate_readings(RecordedDataset(spark, data_dir).raw()).rows.select(
        *RAW.names
    )


def clean_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the cleaned table from the raw table and return it."""
    cleaned_table = Workspace(spark).cleaned
    rebuild_cleaned(RecordedDataset(spark, data_dir).raw_table(), cleaned_table)
    return cleaned_table.read()


def ordered_preview(spark: SparkSession, data_dir: str, rows: int = 10) -> DataFrame:
    """Return the first cleaned rows, ordered by city and time."""
    return preview_cleaned(RecordedDataset(spark, data_dir).raw(), rows)


def cleaned_changes_since(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-25 00:00"
) -> DataFrame:
    """Return the changes to the cleaned table caused by rows ingested at or after ``cutoff``."""
    return get_changes_since(RecordedDataset(spark, data_dir).raw(), cutoff)


def merge_new_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the topic into the cleaned table in daily batches and add each row's change type."""
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    initial_df = materialize(clean_readings(dataset.raw()))
    cleaned_table = workspace.reading_table("cleaned", CLEANED, initial_df)

    quarantine = workspace.state.rejected_messages
    load_messages(
        dataset.messages(), workspace.raw, quarantine, clock=F.col("published_at")
    )
    for batch_df in daily_batches(workspace.raw.read()):
        merge_readings(cleaned_table, batch_df)
    cleaned_table.fold()
    return _add_change_type(cleaned_table, initial_df, _CLEANED_CHANGE_COLUMNS)


def correct_city_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct misspelled city names, rerun to check idempotency, and add each row's change type."""
    dataset = RecordedDataset(spark, data_dir)
    raw_df = dataset.raw()
    cleaned_table = Workspace(spark).reading_table(
        "cleaned", CLEANED, clean_readings(raw_df), raw_df
    )

    unlisted_df = unlisted_city_names(raw_df, dataset.locations())
    corrections_df = materialize(
        unlisted_df.select(
            "city", F.col("suggested_city").alias("correct_city")
        ).dropna()
    )
    # Only cities that receive corrected rows can change, so only those need a snapshot to compare.
    target_city_filter = BloomFilter(
        corrections_df.select(F.col("correct_city").alias("city")), ["city"]
    )
    initial_df = materialize(target_city_filter.passed(cleaned_table.read()))
    correct_names(cleaned_table, corrections_df)
    correct_names(cleaned_table, corrections_df)
    return _add_change_type(
        cleaned_table, initial_df, _CLEANED_CHANGE_COLUMNS, target_city_filter
    )


def rebuild_changed_days(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-31 00:00"
) -> DataFrame:
    """Merge rows ingested at or after ``cutoff`` into a cleaned table and report changes by day."""
    workspace = Workspace(spark)
    raw_df = RecordedDataset(spark, data_dir).raw()
    history_df = raw_df.where(loaded_before(cutoff))
    cleaned_table = workspace.reading_table(
        "cleaned", CLEANED, clean_readings(history_df), history_df
    )
    revision = revise(cleaned_table, raw_df.where(~loaded_before(cutoff)))
    revision.commit()
    is_rewritten = cleaned_table.base.partition_name().isin(cleaned_table.fold())

    observed_date = date_of("observed_at").alias("observed_date")
    is_inserted = F.col("arrived")
    row_counts_df = (
        cleaned_table.read()
        .groupBy(observed_date, is_rewritten.alias("rewritten"))
        .count()
    )
    change_counts_df = revision.rows.groupBy(observed_date).agg(
        F.count_if(is_inserted).alias("inserted"),
        F.count_if(F.col("changed") & ~is_inserted).alias("revised"),
    )
    return join_on_key(
        row_counts_df, change_counts_df, ["observed_date"], "left"
    ).select(
        "observed_date",
        F.col("count").alias("row_count"),
        F.zeroifnull("inserted").alias("inserted_rows"),
        F.zeroifnull("revised").alias("revised_rows"),
        "rewritten",
    )


def refresh_features(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-29 00:00"
) -> DataFrame:
    """Incrementally refresh a training table in daily batches from ``cutoff`` on, and return it."""
    workspace = Workspace(spark)
    raw_df = RecordedDataset(spark, data_dir).raw()
    history_df = raw_df.where(loaded_before(cutoff))
    cleaned_table = workspace.reading_table(
        "cleaned", CLEANED, clean_readings(history_df), history_df
    )
    initial_df = materialize(label_cleaned(cleaned_table.read()))
    training_table = workspace.reading_table("training", LABELLED, initial_df)

    for batch_df in daily_batches(raw_df.where(~loaded_before(cutoff))):
        refresh_training_rows(cleaned_table, training_table, batch_df)
    cleaned_table.fold()
    training_table.fold()
    return _add_change_type(
        training_table, initial_df, {"updated": ["temp_rolling_avg_c", LABEL_COLUMN]}
    )


def compact_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw rows as hourly files, compact them, and summarize each daily partition."""
    table = Workspace(spark).day_table("raw", RAW, "ingested_at")

    def count_files_per_day(column_name: str) -> DataFrame:
        return file_inventory(table).select(
            "ingest_date", F.col("files").alias(column_name)
        )

    append_by_hour(table, RecordedDataset(spark, data_dir).raw())
    files_before_df = materialize(count_files_per_day("files_before"))
    compact(table)
    summary_df = join_on_key(
        content_by_day(table.read()), files_before_df, ["ingest_date"], "left"
    )
    return join_on_key(
        summary_df, count_files_per_day("files_after"), ["ingest_date"], "left"
    )


def _add_change_type(
    table: MergeOnReadTable,
    first: DataFrame,
    change_columns: dict[str, list[str]],
    kept: BloomFilter | None = None,
) -> DataFrame:
    """Add a ``change`` column by comparing the table with its initial snapshot, ``first``.

    The value is "inserted", the first key of ``change_columns`` whose columns differ, or
    "unchanged". Only rows whose key may be in the table's journal can differ from the snapshot, so
    only those are shuffled. If all upserted rows pass the Bloom filter ``kept``, the snapshot only
    needs to contain the rows that pass it.
    """
    final_df = table.read()
    num_partitions = len(table.base.partitions())
    journal_filter = BloomFilter(
        table.journal.read(), READING_KEY, table.base.value, num_partitions
    )
    old_values = F.struct(
        *(
            F.struct(*columns).alias(change_type)
            for change_type, columns in change_columns.items()
        )
    )
    change = F.when(F.col("old").isNull(), "inserted")
    for change_type, columns in change_columns.items():
        change = change.when(
            is_distinct_from(F.struct(*columns), f"old.{change_type}"), change_type
        )
    old_df = journal_filter.passed(first).select(*READING_KEY, old_values.alias("old"))
    flagged_df = journal_filter.marked(final_df, "_touched")
    may_differ = F.col("_touched")
    if kept is not None:
        flagged_df = kept.marked(flagged_df, "_kept")
        may_differ = may_differ & F.col("_kept")
    joined_df = join_on_key(
        flagged_df.where(may_differ).select(final_df.columns),
        old_df,
        READING_KEY,
        "left",
    )
    unchanged_df = flagged_df.where(~may_differ).select(
        *final_df.columns, F.lit("unchanged").alias("change")
    )
    return (
        joined_df.withColumn("change", change.otherwise("unchanged"))
        .drop("old")
        .union(unchanged_df)
    )
