"""Tests for fetching, publishing and loading. Invalid responses and messages are synthetic."""

import io
import json
import urllib.error
import urllib.parse
from datetime import UTC, datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from skyledger.jobs.fetch import fetch_current
from skyledger.jobs.ingest import LoadCounts, load_responses, publish_responses
from skyledger.jobs.quarantine import reprocess_quarantine
from skyledger.operators.decoding import decode_messages
from skyledger.plans import ingestion
from skyledger.schemas import (
    LOCATION,
    MESSAGE_POSITION,
    READING,
    RESPONSE,
    SERVICE_RESPONSE,
)
from skyledger.sources.commits import (
    LOADER_GROUP,
    commit_offsets,
    get_committed_offsets,
)
from skyledger.sources.tables import BATCH_BYTES_SETTING, ParquetTable, create_local_df
from skyledger.sources.topics import ParquetTopic, KafkaTopic, from_kafka, to_kafka
from skyledger.sources.weather_service import RecordedService, WeatherService, http_get
from skyledger.streaming.consumer import BlockedPartition, consume, consume_strictly
from skyledger.streaming.loaders import TAIL_SCHEMA, tail
from tests.builders import (
    time_at,
    make_response_body,
    make_message_df,
    payload,
    make_response_df,
)
from tests.comparison import assert_same_rows, query_reference_rows
from tests.execution import count_rows_read_and_shuffled


def assert_recently_ingested(df):
    now = datetime.now(UTC).replace(tzinfo=None)
    for (ingested_at,) in df.select("ingested_at").distinct().collect():
        assert now - timedelta(minutes=10) < ingested_at <= now


def test_fetch_retries_failures_and_does_not_refetch_after_success(
    spark, work, tmp_path
):
    valid_body = make_response_body()

    def flaky_transport(url, timeout_s):
        """Fail the first ``latitude`` calls: time out, then alternate HTTP 503 and malformed JSON."""
        params = dict(urllib.parse.parse_qsl(urllib.parse.urlsplit(url).query))
        assert (timeout_s, params["timezone"], params["key"]) == (10, "UTC", "none")
        assert len(params["current"].split(",")) == 4
        with open(tmp_path / params["latitude"], "a") as counter_file:
            previous_calls = counter_file.tell()
            counter_file.write("x")
        if previous_calls >= float(params["latitude"]):
            return 200, valid_body
        if previous_calls == 0:
            raise TimeoutError
        return (503, valid_body) if previous_calls % 2 else (200, "{")

    service = WeatherService(
        "https://weather.invalid/?key=none", flaky_transport, retry_pause_s=0
    )
    locations = [("Aster", 0.0, 0.0), ("Birch", 3.0, 0.0), ("Cedar", 6.0, 0.0)]
    fetch_args = (
        create_local_df(spark, locations, LOCATION),
        service,
        work.table("responses", RESPONSE),
    )
    since = F.lit("2024-01-01").cast("timestamp_ntz")

    assert fetch_current(*fetch_args, since) == 1
    assert fetch_current(*fetch_args, since) == 0
    stored_df = fetch_args[-1].read()
    fetch_count = F.count_distinct("fetch_id")
    counts_df = stored_df.groupBy("city").agg(
        F.count("*"), fetch_count, F.max("attempt")
    )
    assert_same_rows(
        counts_df, [("Aster", 1, 1, 1), ("Birch", 4, 1, 4), ("Cedar", 7, 2, 6)]
    )
    call_count = sum(
        len(counter_file.read_text()) for counter_file in tmp_path.iterdir()
    )
    assert stored_df.select("response_id").distinct().count() == call_count == 12


def test_recorded_service_replays_success_recovery_and_exhausted_retries(spark, work):
    locations = [
        ("First try", 1.0, 0.0),
        ("Twin", 1.0, 0.0),
        ("Recovers", 2.0, 0.0),
        ("Lost", 3.0, 0.0),
    ]
    calls = [
        (1.0, 1, 10_000, 200, make_response_body()),
        (1.0, 1, 5, 503, "recorded later"),
        (2.0, 1, 10_001, 200, make_response_body()),
        (2.0, 2, 5, 503, "busy"),
        (2.0, 4, 5, 200, make_response_body()),
        (3.0, 7, 5, 200, make_response_body()),
    ]
    recorded_rows = [
        (call_id, latitude, 0.0, *fields)
        for call_id, (latitude, *fields) in enumerate(calls)
    ]
    service = RecordedService(create_local_df(spark, recorded_rows, SERVICE_RESPONSE))
    response_table = work.table("responses", RESPONSE)
    assert (
        fetch_current(
            create_local_df(spark, locations, LOCATION), service, response_table
        )
        == 1
    )
    statuses = {
        "First try": [200],
        "Twin": [200],
        "Recovers": [None, 503, None, 200],
        "Lost": [None] * 6,
    }
    expected = [
        (city, *attempt)
        for city, attempts in statuses.items()
        for attempt in enumerate(attempts, 1)
    ]
    assert_same_rows(
        response_table.read().select("city", "attempt", "http_status"), expected
    )


def test_http_get_returns_status_and_body_on_http_error():
    http_error = urllib.error.HTTPError(
        "https://weather.invalid", 429, "", {}, io.BytesIO(b"later")
    )
    with mock.patch("urllib.request.urlopen", side_effect=http_error) as mock_urlopen:
        assert http_get("https://weather.invalid", 10) == (429, "later")
    assert mock_urlopen.call_args.kwargs == {"timeout": 10}


def test_direct_load_stores_all_valid_responses(odd):
    stored_df = ingestion.ingest_direct(odd.spark, odd.folder)
    expected = query_reference_rows(
        odd.folder, "flatten_response", "SELECT * EXCLUDE (response_id) FROM it"
    )
    assert_same_rows(stored_df.drop("ingested_at"), expected)
    assert_recently_ingested(stored_df)


def test_incremental_load_appends_only_new_responses(odd):
    stored_df = ingestion.ingest_new_responses(
        odd.spark, odd.folder, (str(time_at(5)), str(time_at(20)))
    )
    query = f"""
        SELECT response_id, CASE WHEN received_at < '{time_at(5)}' THEN 1
            WHEN received_at >= '{time_at(20)}' THEN 2 ELSE 3 END, it.* EXCLUDE (response_id)
        FROM it JOIN api_responses USING (response_id)
    """
    assert_same_rows(
        stored_df.drop("ingested_at"),
        query_reference_rows(odd.folder, "flatten_response", query),
    )
    runs = sorted(stored_df.select("ingested_at", "load_run").distinct().collect())
    assert [run for _, run in runs] == [1, 2, 3]


def test_rejected_responses_are_quarantined_unchanged(spark, work):
    responses_df = make_response_df(spark, (200, make_response_body()), (502, "<html>"))
    assert load_responses(
        responses_df, work.raw, work.state.rejected_responses
    ) == LoadCounts(1, 1)
    expected = [(1, 1, 1, "Aster", time_at(1), 502, "<html>", "http_error")]
    assert_same_rows(work.state.rejected_responses.read(), expected)


def test_published_messages_match_flattened_responses(odd):
    published_df = ingestion.publish_readings(odd.spark, odd.folder)
    assert_same_rows(
        published_df.select("key_names").distinct(), [(",".join(READING.names),)]
    )
    decoded_df = decode_messages(published_df.select(F.col("payload").cast("binary")))
    query = "SELECT 'ok', * EXCLUDE (response_id) FROM it"
    assert_same_rows(
        decoded_df.drop("payload"),
        query_reference_rows(odd.folder, "flatten_response", query),
    )


def test_publishing_preserves_timestamp_string_and_never_reuses_offsets(spark, work):
    work.topic.restore(make_message_df(spark, payload(), first_offset=2**40))
    responses_df = make_response_df(
        spark, *[(200, make_response_body(time="2024-03-10 02:30+05:30"))] * 20
    )
    for _ in range(2):
        publish_responses(responses_df, work.topic, work.state.rejected_responses)
    published_df = work.topic.read().where(F.col("msg_offset") > 2**40)
    assert published_df.select(*MESSAGE_POSITION.names).distinct().count() == 40
    assert all(
        b'"2024-03-10 02:30+05:30"' in row.payload for row in published_df.collect()
    )


def test_kafka_records_convert_to_and_from_messages(spark):
    records_df = spark.sql("""
        SELECT 3 AS partition, 7L AS offset, TIMESTAMP '2024-03-10 02:00:00Z' AS timestamp,
            X'7B7D' AS value
    """)
    assert_same_rows(from_kafka(records_df), [(3, 7, time_at(2), b"{}")])
    assert to_kafka(from_kafka(records_df)).first().asDict() == {"value": b"{}"}


def test_consumer_stores_each_valid_message_once(odd):
    stored_df = ingestion.consume_topic(odd.spark, odd.folder)
    expected = query_reference_rows(
        odd.folder, "sound_messages", "SELECT * EXCLUDE (published_at) FROM it"
    )
    assert_same_rows(stored_df.drop("ingested_at"), expected)
    assert_recently_ingested(stored_df)


def test_consumer_resumes_and_quarantines_raw_payloads(spark, work):
    work.topic.restore(make_message_df(spark, payload(), b"\xff", payload()))
    assert consume(work.topic, work.raw, work.state) == LoadCounts(2, 1)
    assert consume(work.topic, work.raw, work.state) == LoadCounts(0, 0)
    work.topic.restore(make_message_df(spark, payload(), first_offset=3))
    assert consume(work.topic, work.raw, work.state) == LoadCounts(1, 0)
    assert_same_rows(work.raw.read().select("msg_offset"), [(0,), (2,), (3,)])
    assert_same_rows(
        work.state.rejected_messages.read(), [(0, 1, time_at(0), b"\xff", "malformed")]
    )


def test_crash_before_offset_commit_loses_no_messages(odd):
    stored_df = ingestion.consume_after_restart(odd.spark, odd.folder)
    query = """
        SELECT * EXCLUDE (published_at) FROM it WHERE msg_offset >= coalesce((
            SELECT arg_max(next_offset, commit_id) FROM offset_commits AS saved
            WHERE consumer_group = 'loader' AND saved.partition_id = it.partition_id
        ), msg_offset)
    """
    assert_same_rows(
        stored_df.drop("copies"),
        query_reference_rows(odd.folder, "sound_messages", query),
    )
    assert_same_rows(stored_df.select("copies").distinct(), [(1,), (2,)])


def test_restart_replays_only_the_failed_batch(spark, work):
    for offset in (0, 2, 4):
        work.topic.restore(
            make_message_df(spark, payload(), payload(), first_offset=offset).coalesce(
                1
            )
        )
    original_append = ParquetTable.append
    outcomes = iter([None, OSError("planned stop")])

    def append_then_fail_on_second_call(df):
        original_append(work.raw, df)
        if error := next(outcomes):
            raise error

    spark.conf.set(BATCH_BYTES_SETTING, "1")
    try:
        with pytest.raises(StreamingQueryException, match="planned stop"):
            consume(
                work.topic,
                mock.Mock(append=append_then_fail_on_second_call),
                work.state,
            )
    finally:
        spark.conf.unset(BATCH_BYTES_SETTING)
    consume(work.topic, work.raw, work.state)
    assert sorted(row.msg_offset for row in work.raw.read().collect()) == [
        0,
        1,
        2,
        2,
        3,
        3,
        4,
        5,
    ]


def test_read_failure_within_batch_is_logged_and_retried(spark, work, caplog):
    work.topic.restore(make_message_df(spark, payload(), b"oops"))
    failing_stream = work.topic.stream().where(
        F.assert_true(F.col("msg_offset") < 1, "outage").isNull()
    )
    with mock.patch.object(
        ParquetTopic, "stream", side_effect=[failing_stream, work.topic.stream()]
    ):
        assert consume(work.topic, work.raw, work.state) == LoadCounts(1, 1)
    assert "reading the topic failed" in caplog.text


def test_starting_offsets_are_pushed_down_to_source(spark, work):
    for partition, offset in [(0, 0), (0, 100), (1, 0), (4, 0)]:
        position = {"partition": partition, "first_offset": offset}
        work.topic.restore(
            make_message_df(spark, *[b"{}"] * 100, **position).coalesce(1)
        )
    unread_df = work.topic.read({0: 100, 4: 100})
    assert_same_rows(
        unread_df.groupBy("partition_id").min("msg_offset"), [(0, 100), (1, 0)]
    )
    assert count_rows_read_and_shuffled(spark, unread_df.collect) == (200, 0)

    with mock.patch.object(KafkaTopic, "_partition_count", return_value=2):
        options = KafkaTopic(spark, "readings", {}).subscription({1: 7})
    assert json.loads(options["startingOffsets"]) == {"readings": {"0": -2, "1": 7}}


def test_strict_consumer_blocks_on_invalid_message_in_later_batch(spark, work):
    topic = ParquetTopic(spark, work.topic.path, {"maxFilesPerTrigger": "1"})
    topic.restore(
        make_message_df(spark, payload(), payload(), first_offset=2).coalesce(1)
    )
    topic.restore(make_message_df(spark, payload(), b"oops").coalesce(1))
    assert consume_strictly(topic, work.raw, work.state) == {
        0: BlockedPartition(1, "malformed", 3)
    }
    assert_same_rows(work.raw.read().select("msg_offset"), [(0,)])

    assert consume(topic, work.raw, work.state) == LoadCounts(2, 1)
    assert sorted(row.next_offset for row in work.state.commits.read().collect()) == [
        1,
        4,
    ]


def test_strict_consumer_stays_blocked_across_batches_until_offset_is_skipped(
    spark, work
):
    topic = ParquetTopic(spark, work.topic.path, {"maxFilesPerTrigger": "1"})
    topic.restore(make_message_df(spark, payload(), b"{}", payload()).coalesce(1))
    topic.restore(make_message_df(spark, payload(), first_offset=9).coalesce(1))
    topic.restore(make_message_df(spark, payload(), partition=1).coalesce(1))
    commits = work.state.commits
    for _ in range(2):
        assert consume_strictly(topic, work.raw, work.state) == {
            0: BlockedPartition(1, "missing_key", 3)
        }
        assert get_committed_offsets(commits.read()) == {0: 1, 1: 1}

    commit_offsets(commits, LOADER_GROUP, {0: 2})
    assert consume_strictly(topic, work.raw, work.state) == {}
    assert_same_rows(
        work.raw.read().select(*MESSAGE_POSITION.names),
        [(0, 0), (0, 2), (0, 9), (1, 0)],
    )


def test_tail_keeps_running_for_new_messages(spark, work):
    sink_table = work.table("tail", TAIL_SCHEMA)
    query = tail(
        work.topic,
        work.state.position("tail"),
        sink_table.path,
        interval="100 milliseconds",
    )
    try:
        for offset, content in enumerate((b"{}", b"oops")):
            work.topic.restore(make_message_df(spark, content, first_offset=offset))
            query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert_same_rows(sink_table.read(), [(0, 0, True, "{}"), (0, 1, False, None)])


def test_tail_prints_each_message_to_console_once(spark, work, capsys):
    work.topic.restore(make_message_df(spark, *[payload()] * 2500))
    for _ in range(2):
        tail(work.topic, work.state.position("tail")).awaitTermination()
    printed_messages = map(json.loads, capsys.readouterr().out.splitlines())
    assert sorted(message["msg_offset"] for message in printed_messages) == list(
        range(2500)
    )


def test_reprocessing_loads_recoverable_messages_and_keeps_others_quarantined(
    spark, work
):
    valid_payload = payload()
    recoverable = {
        valid_payload.replace(b"Aster", b"\xc9a "): ("Éa ", 10.0, 0),
        json.dumps(valid_payload.decode()).encode(): ("Aster", 10.0, 0),
        b" [ "
        + payload(weather_code=3.0, temperature_c=None)
        + b"]": ("Aster", None, 3),
        b'{"reading": '
        + payload(CITY="Birch", weather_code=6.1e1)
        + b"}": ("Birch", 10.0, 61),
        b'[{"CITY": "Birch", ' + valid_payload[1:] + b"]": ("Aster", 10.0, 0),
    }
    unrecoverable = {
        None: "malformed",
        valid_payload[:-1]: "malformed",
        b"[[" + valid_payload + b"]]": "malformed",
        b"[" + valid_payload + b"," + valid_payload + b"]": "malformed",
        b'{"reading": ' + valid_payload + b', "more": 1}': "missing_key",
        b'[{"city": "Aster"}]': "missing_key",
        payload(weather_code=3.5): "bad_value",
        payload(weather_code="3"): "bad_value",
        payload(weather_code=2.0**31): "bad_value",
    }
    quarantine = work.state.rejected_messages
    work.topic.restore(make_message_df(spark, *recoverable, *unrecoverable))
    assert consume(work.topic, work.raw, work.state).delivered == 0

    verdicts = ["ok"] * len(recoverable) + list(unrecoverable.values())
    reprocessed_df = reprocess_quarantine(quarantine, work.raw).select(
        "msg_offset", "verdict"
    )
    assert_same_rows(reprocessed_df, enumerate(verdicts))
    assert reprocess_quarantine(quarantine, work.raw).count() == len(unrecoverable)
    assert_same_rows(
        work.raw.read().select("city", "temperature_c", "weather_code"),
        recoverable.values(),
    )
    assert_same_rows(quarantine.read().select("payload"), zip(unrecoverable))


def test_replay_appends_only_missing_readings_without_duplicates(odd):
    appended_df = ingestion.replay_missing_readings(odd.spark, odd.folder)
    query = """
        SELECT * EXCLUDE (published_at) FROM it ANTI JOIN raw_observations AS known
        ON (it.city, it.observed_at) IS NOT DISTINCT FROM (known.city, known.observed_at)
    """
    expected = query_reference_rows(odd.folder, "first_messages", query)
    assert_same_rows(
        appended_df.select(*MESSAGE_POSITION.names, *READING.names), expected
    )
    assert_recently_ingested(appended_df)
