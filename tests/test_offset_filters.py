"""Tests for reading offset ranges from a topic with many partitions."""

import pytest

from skyledger.sources.topics import filter_before_offsets, filter_from_offsets
from skyledger.streaming.consumer import BlockedPartition, consume_strictly
from tests.builders import make_message_df, payload
from tests.comparison import assert_same_rows, get_physical_plan


@pytest.mark.parametrize("partitions", [9, 200])
def test_offset_filters_are_exact_without_per_partition_predicates(spark, partitions):
    partition_offsets = [
        (p, 2**32 + i) for p in range(-1, partitions + 1) for i in range(8)
    ]
    messages_df = spark.range((partitions + 2) * 8).selectExpr(
        "id div 8 - 1 AS partition_id", f"{2**32} + id % 8 AS msg_offset"
    )
    starts = {p: 2**32 + p % 5 for p in range(partitions) if p % 31 != 3}
    ends = {p: 2**32 + 8 - p % 4 for p in range(partitions) if p % 7 != 2}
    filtered_df = filter_before_offsets(filter_from_offsets(messages_df, starts), ends)
    expected = [
        (p, offset)
        for p, offset in partition_offsets
        if starts.get(p, 0) <= offset < ends.get(p, 0)
    ]
    assert get_physical_plan(filtered_df).count(" OR ") < 64
    assert_same_rows(filtered_df, expected)


def test_strict_consumer_stops_at_invalid_message_in_each_of_many_partitions(
    spark, work
):
    messages_df = make_message_df(spark, payload(), b"{}", payload()).drop(
        "partition_id"
    )
    exploded_df = messages_df.selectExpr(
        "*", "explode(sequence(0, 39)) AS partition_id"
    )
    work.topic.restore(
        exploded_df.withColumn(
            "msg_offset", exploded_df.msg_offset + exploded_df.partition_id
        )
    )
    blocked = consume_strictly(work.topic, work.raw, work.state)
    assert blocked == {p: BlockedPartition(p + 1, "missing_key", 2) for p in range(40)}
    loaded_df = work.raw.read().select("partition_id", "msg_offset")
    assert_same_rows(loaded_df, [(p, p) for p in range(40)])
