"""Changes to large tables must not shuffle unaffected rows."""

import pytest
from pyspark.sql import functions as F

from skyledger.jobs import compaction
from skyledger.operators.cleaning import clean_readings
from skyledger.operators.layout import BROADCAST_BYTES_SETTING, SKEW_THRESHOLD_SETTING
from skyledger.operators.sieve import BloomFilter
from skyledger.plans import cleaning as plans
from skyledger.reports.quality import content_by_day
from skyledger.schemas import CLEANED, LOCATION, RAW, READING_KEY
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import create_local_df
from tests.builders import make_raw_df
from tests.comparison import assert_same_rows
from tests.execution import count_rows_read_and_shuffled, count_rows_written

CITIES, HOURS = 60, 96
ROW_COUNT = CITIES * HOURS


@pytest.fixture(autouse=True)
def low_limits(spark):
    settings = {
        BROADCAST_BYTES_SETTING: "4096",
        SKEW_THRESHOLD_SETTING: "1000",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (f"City {n}", hour, hour % 7.0, hour)
        for n in range(CITIES)
        for hour in range(HOURS)
    ]
    return materialize(make_raw_df(spark, *rows, (None, None, 1.0, 0)))


@pytest.fixture(scope="module")
def late(spark):
    rows = [(f"City {n}", 4 * n + 0.5, 30.0, 99) for n in range(24)]
    return make_raw_df(spark, *rows, (None, None, 2.0, -1), ("City 1", None, 3.0, 99))


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(history):
    keys_df = history.where(F.col("city").isNull() | (F.col("city") == "City 3"))
    bloom_filter = BloomFilter(keys_df.union(keys_df), READING_KEY)
    assert keys_df.exceptAll(bloom_filter.passed(history)).isEmpty()
    assert bloom_filter.passed(history).count() < 2 * keys_df.count()
    assert_same_rows(
        bloom_filter.passed(history).union(bloom_filter.held_back(history)), history
    )


def test_large_partitions_are_written_without_shuffle(spark, work, history):
    cleaned_df = materialize(clean_readings(history))
    assert (
        count_rows_read_and_shuffled(
            spark, lambda: work.reading_table("cleaned", CLEANED, cleaned_df)
        )[1]
        < ROW_COUNT / 10
    )
    table = work.day_table("cleaned", CLEANED)
    assert_same_rows(table.read(), cleaned_df)
    assert_same_rows(
        table.read(["2024-03-11"]), cleaned_df.where("date(observed_at) = '2024-03-11'")
    )


def test_rebuild_changed_days_shuffles_history_once(spark, history, late, tmp_path):
    history.union(late).write.parquet(f"{tmp_path}/raw_observations.parquet")

    def run():
        changed_days_df = plans.rebuild_changed_days(
            spark, str(tmp_path), "2024-03-14 01:00"
        )
        assert changed_days_df.groupBy().sum(
            "inserted_rows", "revised_rows"
        ).first() == (25, 50)

    assert count_rows_read_and_shuffled(spark, run)[1] < 2 * ROW_COUNT


def test_correct_city_names_shuffles_history_once(spark, history, tmp_path):
    misspelled_df = make_raw_df(
        spark, *[("city 5", 24 * day + 0.5, 30.0, 99) for day in range(4)]
    )
    history.union(misspelled_df).write.parquet(f"{tmp_path}/raw_observations.parquet")
    locations_df = create_local_df(spark, [("City 5", 0.0, 0.0)], LOCATION)
    locations_df.write.parquet(f"{tmp_path}/locations.parquet")

    def run():
        counts_df = (
            plans.correct_city_names(spark, str(tmp_path)).groupBy("change").count()
        )
        assert dict(counts_df.collect()) == {
            "inserted": 4,
            "revised": 8,
            "unchanged": ROW_COUNT - 7,
        }

    assert count_rows_read_and_shuffled(spark, run)[1] < 2 * ROW_COUNT


def test_correct_city_names_writes_no_extra_copy_of_unaffected_cities(
    spark, history, tmp_path
):
    misspelled_df = make_raw_df(spark, ("city 5", 0.5, 30.0, 99))
    history.union(misspelled_df).write.parquet(f"{tmp_path}/raw_observations.parquet")
    locations_df = create_local_df(spark, [("City 5", 0.0, 0.0)], LOCATION)
    locations_df.write.parquet(f"{tmp_path}/locations.parquet")

    def run():
        counts_df = (
            plans.correct_city_names(spark, str(tmp_path)).groupBy("change").count()
        )
        assert dict(counts_df.collect()) == {
            "inserted": 1,
            "revised": 2,
            "unchanged": ROW_COUNT - 1,
        }

    assert count_rows_written(spark, run) < 2 * ROW_COUNT


def test_large_partitions_are_compacted_without_shuffle(spark, work, history):
    table = work.day_table("raw", RAW, "ingested_at")
    compaction.append_by_hour(table, history)
    assert (
        count_rows_read_and_shuffled(spark, lambda: compaction.compact(table))[1]
        < ROW_COUNT / 10
    )
    assert max(day.files for day in compaction.file_inventory(table).collect()) == 1
    assert_same_rows(table.read(), history)


def test_rows_with_hash_collision_count_as_distinct(spark):
    # Hashing skips nulls, so these rows collide even though the value is in a different column.
    base_df = make_raw_df(spark, ("Aster", 0, 5.0, 0)).withColumn(
        "humidity_pct", F.lit(None)
    )
    colliding_df = base_df.withColumns(
        {"temperature_c": F.lit(None), "humidity_pct": F.lit(5.0)}
    )
    daily_df = content_by_day(base_df.union(colliding_df).union(colliding_df))
    assert_same_rows(daily_df.select("row_count", "distinct_rows"), [(3, 2)])
