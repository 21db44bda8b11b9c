"""Decoding and write costs of the loaders. The corrupted payloads are synthetic."""

import re

from skyledger.operators.decoding import decode_messages
from skyledger.reports.delivery import consumer_lag
from skyledger.sources.commits import commit_offsets
from skyledger.sources.topics import filter_before_offsets
from skyledger.streaming import consumer
from skyledger.streaming.consumer import BlockedPartition, consume_strictly
from tests.builders import make_message_df, payload
from tests.comparison import assert_same_rows
from tests.execution import executed_plans

JIT_METHOD_LIMIT_BYTES = 8000


def make_backlog(size: int, *malformed_indexes: int) -> list[bytes]:
    return [
        b"oops" if index in malformed_indexes else payload() for index in range(size)
    ]


def test_strict_consumer_does_not_decode_backlog_after_early_malformed_message(
    spark, work, monkeypatch
):
    decoded_counts = []

    def count_and_decode(messages_df):
        decoded_counts.append(messages_df.count())
        return decode_messages(messages_df)

    monkeypatch.setattr(consumer, "decode_messages", count_and_decode)
    work.topic.restore(make_message_df(spark, *make_backlog(1000, 3)))
    assert consume_strictly(work.topic, work.raw, work.state) == {
        0: BlockedPartition(3, "malformed", 997)
    }
    assert sum(decoded_counts) < 100


def test_strict_consumer_finds_first_malformed_message_in_any_offset_range(spark, work):
    malformed_indexes = [0, 1, 2, 3, 63]
    for index in [*malformed_indexes, 64]:
        payloads = make_backlog(64, index, index + 9)
        work.topic.restore(
            make_message_df(spark, *payloads, first_offset=2**60, partition=index)
        )
    blocked = consume_strictly(work.topic, work.raw, work.state)
    assert blocked == {
        i: BlockedPartition(2**60 + i, "malformed", 64 - i) for i in malformed_indexes
    }
    loaded_counts_df = work.raw.read().groupBy("partition_id").count()
    assert_same_rows(loaded_counts_df, [(i, i) for i in (1, 2, 3, 63, 64)])


def test_consumer_lag_avoids_per_message_arrays(spark, work):
    commits = work.state.commits
    for group, offset in {"early": 2, "also early": 2, "late": 4, "done": 5}.items():
        commit_offsets(commits, group, {0: offset})
    messages_df = make_message_df(spark, *make_backlog(5))
    with executed_plans(spark) as plans:
        lag_df = consumer_lag(
            messages_df, commits.read(), ["new", "early", "late", "done"]
        )
    expected = [("new", 5), ("early", 3), ("late", 1), ("done", 0)]
    assert_same_rows(lag_df.select("consumer_group", "waiting_messages"), expected)
    assert not any("lambdafunction" in plan for plan in plans)


def test_offset_filters_for_many_partitions_stay_below_jit_method_limit(small, capsys):
    start_offsets = dict.fromkeys(range(240), 5)
    end_offsets = dict.fromkeys(range(150), 50)
    small.spark.conf.set("spark.sql.adaptive.enabled", False)
    try:
        filter_before_offsets(small.topic().read(start_offsets), end_offsets).explain(
            "codegen"
        )
    finally:
        small.spark.conf.set("spark.sql.adaptive.enabled", True)
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < JIT_METHOD_LIMIT_BYTES
