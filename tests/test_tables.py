"""Round-trip and crash recovery tests for stored tables."""

import uuid
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F
from skyledger.jobs.compaction import append_by_hour, compact, file_inventory
from skyledger.operators.cleaning import clean_readings
from skyledger.plans.cleaning import compact_raw
from skyledger.schemas import CLEANED, RAW, READING_KEY
from skyledger.sources import files
from skyledger.sources.partitioned import NULL_PARTITION, PartitionedTable
from skyledger.sources.scratch import create_scratch_dir, scratch_scope, get_shared_dir
from skyledger.sources.tables import RowCountMismatch, conform_to_schema
from skyledger.sources.updatable import MergeOnReadTable
from tests.builders import make_raw_df, make_raw_row
from tests.comparison import assert_same_rows, connect_duckdb
from tests.execution import executed_plans

ROWS = [("Aster", 0, 1.0), ("Aster", 24, 2.0), ("Aster", 48, 3.0), (None, None, 4.0)]


class SimulatedCrash(Exception):
    """Raised to simulate the application being killed."""


@pytest.fixture
def table(spark, tmp_path):
    table = PartitionedTable.by_day(spark, str(tmp_path), RAW)
    table.overwrite(make_raw_df(spark, *ROWS))
    return table


def test_replace_overwrites_only_given_partitions_and_can_empty_one(spark, table):
    untouched_files = sorted(Path(table.path, "day=2024-03-10").iterdir())
    partitions = ["2024-03-11", "2024-03-12", NULL_PARTITION]
    table.replace(partitions, make_raw_df(spark, ("Birch", 25, 5.0), (None, None, 6.0)))

    expected = [
        make_raw_row(*row) for row in (ROWS[0], ("Birch", 25, 5.0), (None, None, 6.0))
    ]
    assert_same_rows(table.read(), expected)
    assert_same_rows(spark.read.parquet(table.path).drop("day"), expected)
    assert sorted(Path(table.path, "day=2024-03-10").iterdir()) == untouched_files


def test_interrupted_partition_swap_is_recovered_once_and_only_by_writer(spark, table):
    def crash_during_commit(self, df, *_, **__):
        """Stage all new partitions, delete the files of one old partition, then crash."""
        df.write.parquet(f"{table.path}/.spark-staging-stopped", partitionBy="day")
        make_raw_df(spark).write.parquet(f"{table.path}/day=2024-03-10", "overwrite")
        raise SimulatedCrash

    merge_table = MergeOnReadTable(table, READING_KEY)
    merge_table.upsert(
        table.read().withColumn("temperature_c", F.col("temperature_c") + 10)
    )
    with mock.patch.object(
        PartitionedTable, "_write", crash_during_commit
    ), pytest.raises(SimulatedCrash):
        merge_table.fold()
    paths_before_read = sorted(Path(table.path).rglob("*"))
    assert table.read().count() == 3
    assert sorted(Path(table.path).rglob("*")) == paths_before_read

    table.append(make_raw_df(spark, ("Birch", 1, 0.0)))
    assert sorted(row.temperature_c for row in table.read().collect()) == [
        0,
        2,
        3,
        4,
        11,
    ]
    for _ in range(2):
        merge_table.fold()
        assert sorted(row.temperature_c for row in table.read().collect()) == [
            0,
            11,
            12,
            13,
            14,
        ]


def test_merging_updates_writes_each_partition_once_and_removes_delta_files(
    spark, table
):
    merge_table = MergeOnReadTable(table, READING_KEY)
    merge_table.upsert(make_raw_df(spark, ("Birch", 0, 5.0), ("Birch", 24, 6.0)))
    with executed_plans(spark) as plans:
        merge_table.fold()
    assert sum("WriteFiles" in plan for plan in plans) == 1
    assert not list(Path(table.path).glob("_*/**/*.parquet"))


def test_compaction_aborts_on_row_count_mismatch(spark, work):
    table = work.day_table("raw", RAW, "ingested_at")
    raw_df = make_raw_df(spark, ("Aster", 0, 1.0, 0), ("Aster", 1, 1.0, 1))
    append_by_hour(table, raw_df)
    lossy_materialize = mock.patch(
        "skyledger.jobs.compaction.materialize", lambda df: df.limit(1)
    )
    with lossy_materialize, pytest.raises(RowCountMismatch):
        compact(table)
    assert_same_rows(table.read(), raw_df)


def test_decimal_weather_code_is_truncated_to_int(spark):
    rows = [("Aster", 0, 1.0, 0, 619), ("Aster", 1, 1.0, 0, 30)]
    decimal_code = (F.col("weather_code") / 10).cast("decimal(38, 1)")
    stored_df = make_raw_df(spark, *rows).withColumn("WEATHER_CODE", decimal_code)
    cleaned_df = clean_readings(conform_to_schema(stored_df, RAW)).select(
        "weather_code", "weather_description"
    )
    assert cleaned_df.dtypes[0] == ("weather_code", "int")
    assert_same_rows(cleaned_df, [(61, "Slight rain"), (3, "Overcast")])


def test_upserts_apply_in_order_before_and_after_merge_into_base_table(spark, table):
    merge_table = MergeOnReadTable(table, READING_KEY, fold_every=3)
    batches = [
        ([(None, None, 9.0), ("Birch", 0, 5.0)], [ROWS[1]]),
        ([("Birch", 0, 6.0)], [("Birch", 0, 0.0), ROWS[2]]),
        ([("Aster", 24, 7.0)], []),
        ([], [(None, None, 0.0)]),
    ]
    expected = {row[:2]: row for row in ROWS}
    for batch_number, (upserts, deletions) in enumerate(batches, start=1):
        merge_table.upsert(make_raw_df(spark, *upserts), make_raw_df(spark, *deletions))
        for row in deletions:
            del expected[row[:2]]
        expected |= {row[:2]: row for row in upserts}
        assert_same_rows(
            merge_table.read(), [make_raw_row(*row) for row in expected.values()]
        )
        if batch_number == 3:
            assert_same_rows(
                spark.read.parquet(table.path).drop("day"), merge_table.read()
            )
    assert_same_rows(merge_table.read(["2024-03-11"]), [make_raw_row("Aster", 24, 7.0)])
    assert merge_table.fold() == [NULL_PARTITION]
    assert merge_table.fold() == []


def test_uncommitted_upsert_is_not_visible(spark, table):
    merge_table = MergeOnReadTable(table, READING_KEY)
    with mock.patch.object(
        files, "write_record", side_effect=SimulatedCrash
    ), pytest.raises(SimulatedCrash):
        merge_table.upsert(make_raw_df(spark, ("Aster", 0, 99.0)))
    merge_table.upsert(make_raw_df(spark, ("Birch", 0, 5.0)))
    assert_same_rows(
        merge_table.read(), [make_raw_row(*row) for row in (*ROWS, ("Birch", 0, 5.0))]
    )


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, work):
    raw_df = make_raw_df(
        spark,
        *[("Aster", 0, 1.0, ingest_hour) for ingest_hour in (0, 0, 1, 2.5, 24, None)],
    )
    table = work.day_table("raw", RAW, "ingested_at")
    append_by_hour(table, raw_df)
    assert sorted(row.files for row in file_inventory(table).collect()) == [1, 1, 3]
    assert compact(table) == ["2024-03-10"]
    assert compact(table) == []
    assert_same_rows(table.read(), raw_df)


def test_compact_raw_reports_stats_per_day(odd):
    daily_stats = compact_raw(odd.spark, odd.folder).collect()
    expected = connect_duckdb(odd.folder).sql("""
        SELECT ingested_at::DATE, count(*), count(DISTINCT whole), min(observed_at),
            max(observed_at), greatest(count(DISTINCT hour(ingested_at)), 1), 1
        FROM raw_observations AS whole GROUP BY 1
    """)
    assert_same_rows(daily_stats, expected.fetchall())


def test_scratch_dir_is_under_shared_dir_and_deleted_on_scope_exit(spark):
    outer_dir = create_scratch_dir(spark)
    with scratch_scope():
        inner_dir = create_scratch_dir(spark)
        assert inner_dir.startswith(get_shared_dir(spark))
        assert files.exists(spark, inner_dir)
    assert files.exists(spark, outer_dir)
    assert not files.exists(spark, inner_dir)


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = mock.Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)
