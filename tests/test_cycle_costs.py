"""Tests for the hourly cycle's writes and sort parallelism."""

from skyledger.operators.layout import compute_sort_task_count
from skyledger.plans.ingestion import hourly_cycle
from skyledger.schemas import RAW
from tests.execution import executed_plans


def test_cycle_writes_history_only_as_cleaned_rows(spark, odd):
    with executed_plans(spark) as plans:
        hourly_cycle(spark, odd.folder)
    write_plans = [
        plan for plan in plans if "InsertIntoHadoopFsRelationCommand" in plan
    ]
    history_writes = [
        plan for plan in write_plans if "raw_observations.parquet" in plan
    ]
    assert len(history_writes) == 1 and "temp_rolling_avg_c" in history_writes[0]


def test_rows_per_sort_task_are_bounded(spark):
    assert compute_sort_task_count(spark, 0) is None
    for row_count in (10**7, 10**9, 10**11):
        assert row_count / compute_sort_task_count(spark, row_count) <= 4_000_000
