"""Streaming views must not depend on micro-batch boundaries, arrival order or restarts."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from skyledger.schemas import RESPONSE
from skyledger.streaming.wet_spells import WetSpells
from tests.builders import time_at, make_message_df, payload
from tests.comparison import assert_same_rows


def split_out_of_order(df, column):
    """Split ``df`` by hash into a large and a small part, ignoring time and offset order."""
    is_late = F.pmod(F.hash(column), F.lit(5)) == 0
    return df.where(~is_late), df.where(is_late)


def run_batch_and_crash_before_commit(view, topic):
    """Process the view's next micro-batch, then fail before its offsets are committed."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def crashing_foreach_batch(writer, process_batch):
        def process_and_crash(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            raise RuntimeError("planned stop")

        return original_foreach_batch(writer, process_and_crash)

    crash_patch = mock.patch.object(
        DataStreamWriter, "foreachBatch", crashing_foreach_batch
    )
    with crash_patch, pytest.raises(StreamingQueryException, match="planned stop"):
        view.follow(topic).awaitTermination()


def test_late_reading_merges_spells_and_earlier_dry_duplicate_splits_them(spark, work):
    view = WetSpells(spark, work.path("view"))
    separate = [(time_at(22), time_at(23), 2), (time_at(26), time_at(26), 1)]
    merged = [(time_at(22), time_at(26), 4)]
    batches = [
        ([22, 23, 26], 61, 30, separate),
        ([24.5], 61, 31, merged),
        ([24.5], 0, 29, separate),
    ]
    for batch_index, (hours, weather_code, published, expected) in enumerate(batches):
        payloads = [payload(hour=hour, weather_code=weather_code) for hour in hours]
        work.topic.restore(
            make_message_df(
                spark, *payloads, partition=batch_index, published=published
            )
        )
        view.follow(work.topic).awaitTermination()
        assert_same_rows(
            view.read().select("spell_start", "spell_end", "readings"), expected
        )


def test_new_reading_extends_multi_day_spell(spark, work):
    view = WetSpells(spark, work.path("view"))
    for batch_index, hours in enumerate([[-500, -400, -300, *range(200)], [200]]):
        payloads = [payload(hour=hour, weather_code=61) for hour in hours]
        work.topic.restore(make_message_df(spark, *payloads, partition=batch_index))
        view.run(work.topic)
    long_spells_df = (
        view.read().where("readings > 1").select("spell_start", "spell_end", "readings")
    )
    assert_same_rows(long_spells_df, [(time_at(0), time_at(200), 201)])
