"""Plans that validate and ingest recorded API responses and topic messages."""

import logging
import uuid
from dataclasses import astuple, dataclass, field
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyledger.functions.times import timestamp_literal
from skyledger.jobs import fetch, quarantine
from skyledger.jobs.cycle import run_cycle
from skyledger.jobs.ingest import load_responses, publish_responses, replay_missing
from skyledger.jobs.layers import profile_columns, set_up_layers
from skyledger.operators.decoding import decode_messages, decode_responses, is_ok
from skyledger.plans.workspace import Workspace
from skyledger.reports.delivery import consumer_lag, route_overlap
from skyledger.schemas import (
    INT,
    LONG,
    MESSAGE_POSITION,
    RAW,
    READING,
    RESPONSE,
    STRING,
    TOPIC_ROUTE,
    VALUE_COLUMNS,
    build_schema,
)
from skyledger.sources.commits import LOADER_GROUP, get_latest_commits
from skyledger.sources.datasets import RecordedDataset
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import ParquetTable, Table, create_local_df
from skyledger.sources.topics import ParquetTopic, Offsets
from skyledger.sources.weather_service import RecordedService
from skyledger.streaming.consumer import (
    consume,
    consume_strictly,
    reset_out_of_range_offsets,
)
from skyledger.streaming.loaders import TAIL_SCHEMA, load_new_responses, tail

log = logging.getLogger(__name__)

_PLANNED_STOP_MESSAGE = "planned stop of the recovery drill"
_STORED_COUNT_COLUMNS = ("loaded_rows", "quarantined_rows")


def create_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up the layers, load the history, rerun the setup, and profile the stored raw table."""
    run_id = uuid.uuid4().hex[:12]
    layer_args = f"raw_{run_id}", f"cleaned_{run_id}", Workspace(spark).folder
    set_up_layers(spark, *layer_args).raw.append(RecordedDataset(spark, data_dir).raw())
    return profile_columns(set_up_layers(spark, *layer_args).raw.read())


def fetch_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every location from the recorded weather service and return each stored attempt."""
    dataset = RecordedDataset(spark, data_dir)
    responses_table = Workspace(spark).table("responses", RESPONSE)
    service = RecordedService(dataset.service_answers())
    fetch.fetch_current(dataset.locations(), service, responses_table)
    attempts_df = decode_responses(responses_table.read())
    return attempts_df.select(
        "city", "attempt", "http_status", "verdict", "observed_at", *VALUE_COLUMNS
    )


def validate_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every weather service response."""
    decoded_df = decode_responses(RecordedDataset(spark, data_dir).responses())
    return decoded_df.select("response_id", "city", "verdict", "observed_at")


def flatten_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each valid response into a reading, keeping ``response_id`` for lineage."""
    decoded_df = decode_responses(RecordedDataset(spark, data_dir).responses())
    return decoded_df.where(is_ok()).select("response_id", *READING.names)


def validate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for every topic message, with its reading if valid."""
    decoded_df = decode_messages(RecordedDataset(spark, data_dir).messages())
    return decoded_df.select(*MESSAGE_POSITION.names, "verdict", *READING.names)


def ingest_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the responses into an empty raw table, bypassing the topic, and return its rows."""
    workspace = Workspace(spark)
    load_responses(
        RecordedDataset(spark, data_dir).responses(),
        workspace.raw,
        workspace.state.rejected_responses,
    )
    return workspace.raw.read().select(*RAW.names)


def ingest_new_responses(
    spark: SparkSession,
    data_dir: str,
    delayed: tuple[str, str] = ("2024-04-01 00:00", "2024-04-01 08:00"),
) -> DataFrame:
    """Load responses incrementally, with the ``delayed`` range last, then rerun with no new data.

    Returns the stored rows, each with the ``load_run`` that appended it.
    """
    workspace = Workspace(spark)
    responses_df = RecordedDataset(spark, data_dir).responses()
    landing_table = workspace.table("responses", RESPONSE)
    target_schema = build_schema(build_schema(response_id=LONG, load_run=INT), RAW)
    target_table = workspace.table("loaded", target_schema).create()
    before_delay = F.col("received_at") < timestamp_literal(delayed[0])
    after_delay = F.col("received_at") >= timestamp_literal(delayed[1])
    for run, batch_filter in enumerate(
        [before_delay, after_delay, ~before_delay & ~after_delay, None], start=1
    ):
        if batch_filter is not None:
            landing_table.append(responses_df.where(batch_filter))
        load_new_responses(
            landing_table,
            _RunTaggingTable(spark, target_table.path, target_table.schema, run),
            workspace.state,
        )
    return target_table.read()


def publish_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the responses to an empty topic and return each payload with its keys and values."""
    workspace = Workspace(spark)
    responses_df = RecordedDataset(spark, data_dir).responses()
    publish_responses(responses_df, workspace.topic, workspace.state.rejected_responses)
    value_types = {name: READING[name].dataType for name in VALUE_COLUMNS}
    payload_schema = build_schema(city=STRING, observed_at=STRING, **value_types)
    payload_json = F.col("payload").cast("string")
    messages_df = workspace.topic.read().select(
        payload_json.alias("payload"),
        F.array_join(F.json_object_keys(payload_json), ",").alias("key_names"),
        F.from_json(payload_json, payload_schema).alias("reading"),
    )
    return messages_df.select("payload", "key_names", "reading.*")


def consume_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic into an empty raw table, rerun as a no-op, and return the table's rows."""
    workspace = Workspace(spark)
    topic = RecordedDataset(spark, data_dir).topic()
    consume(topic, workspace.raw, workspace.state)
    consume(topic, workspace.raw, workspace.state)
    return workspace.raw.read().select(*MESSAGE_POSITION.names, *RAW.names)


def stream_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic and return the quarantined messages with payload size and reason."""
    workspace = Workspace(spark)
    consume(RecordedDataset(spark, data_dir).topic(), workspace.raw, workspace.state)
    payload_bytes = F.octet_length("payload").cast("long").alias("payload_bytes")
    rejected_df = workspace.state.rejected_messages.read()
    return rejected_df.select(
        *MESSAGE_POSITION.names, "published_at", "verdict", payload_bytes
    )


def consume_after_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test crash recovery: resume from the committed offsets, fail after a write, and restart.

    Returns each stored message with its number of ``copies``, exposing duplicates from the failure.
    """
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    workspace.state.commits.append(dataset.commits())
    target_table = _FailAfterWriteTable(spark, workspace.raw.path, workspace.raw.schema)
    for _ in workspace.topic.play_back(dataset.messages(), parts=3):
        try:
            consume(workspace.topic, target_table, workspace.state)
        except StreamingQueryException as exc:
            if _PLANNED_STOP_MESSAGE not in str(exc):
                raise
            log.info("stopped between write and saved position; restarting")
            target_table = workspace.raw
            consume(workspace.topic, target_table, workspace.state)
    grouped = workspace.raw.read().groupBy(*MESSAGE_POSITION.names, *READING.names)
    return grouped.agg(F.count("*").alias("copies"))


def consume_until_bad_message(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume in strict mode, retry, and report the loaded and blocked messages per partition."""
    workspace = Workspace(spark)
    topic = RecordedDataset(spark, data_dir).topic()
    consume_strictly(topic, workspace.raw, workspace.state)
    blocked_partitions = consume_strictly(topic, workspace.raw, workspace.state)

    blocked_df = create_local_df(
        spark,
        [
            (partition, *astuple(block_info))
            for partition, block_info in blocked_partitions.items()
        ],
        build_schema(
            partition_id=LONG, blocked_offset=LONG, verdict=STRING, waiting_rows=LONG
        ),
    )
    loaded_counts_df = (
        workspace.raw.read()
        .groupBy("partition_id")
        .agg(F.count("*").alias("loaded_rows"))
    )
    return loaded_counts_df.join(blocked_df, "partition_id", "full").fillna(
        0, ["loaded_rows", "waiting_rows"]
    )


def consume_shared_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unblock a strict consumer with one run in quarantine mode, then switch back.

    Returns the stored row counts and the group's resulting offset and lag, per run and partition.
    """
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    topic, run_reports = dataset.topic(), []
    workspace.state.commits.append(dataset.commits())
    for run, consume_fn in enumerate(
        [consume_strictly, consume, consume_strictly], start=1
    ):
        consume_fn(topic, workspace.raw, workspace.state)
        lag_df = consumer_lag(
            topic.read(), workspace.state.commits.read(), groups=[LOADER_GROUP]
        )
        run_reports.append(
            materialize(
                _add_stored_counts(lag_df, workspace).withColumn("load_run", F.lit(run))
            )
        )

    run_window = Window.partitionBy("partition_id").orderBy("load_run")
    count_deltas = [
        (F.col(name) - F.lag(name, default=0).over(run_window)).alias(name)
        for name in _STORED_COUNT_COLUMNS
    ]
    runs_df = reduce(DataFrame.union, run_reports)
    return runs_df.select(
        "load_run", "partition_id", *count_deltas, "next_offset", "waiting_messages"
    )


def consume_after_expiry(
    spark: SparkSession, data_dir: str, group: str = "archive"
) -> DataFrame:
    """Test recovery of a consumer group whose offsets may have expired, with one failed read.

    Returns each partition's start offset, lost offsets, stored row counts and latest commit.
    """
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    topic = _FailOnceTopic(spark, dataset.topic().path)
    commits = workspace.state.commits
    commits.append(dataset.commits())
    resume_points = reset_out_of_range_offsets(topic, commits, group)
    consume(topic, workspace.raw, workspace.state, group)

    resume_schema = build_schema(
        committed_offset=LONG,
        position_state=STRING,
        start_offset=LONG,
        lost_offsets=LONG,
    )
    rows = [
        (partition, *astuple(resume_point))
        for partition, resume_point in resume_points.items()
    ]
    resume_points_df = create_local_df(
        spark, rows, build_schema(build_schema(partition_id=LONG), resume_schema)
    )
    latest_commits_df = get_latest_commits(commits.read()).where(
        F.col("consumer_group") == group
    )
    return _add_stored_counts(resume_points_df, workspace).join(
        latest_commits_df.drop("consumer_group"), "partition_id"
    )


def reload_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume the topic, then repair and reprocess the quarantine twice to check idempotency.

    Returns each quarantined message with its old and new validation results, and its reading if
    it was loaded.
    """
    workspace = Workspace(spark)
    consume(RecordedDataset(spark, data_dir).topic(), workspace.raw, workspace.state)
    reprocessed_df = quarantine.reprocess_quarantine(
        workspace.state.rejected_messages, workspace.raw
    )
    quarantine.reprocess_quarantine(workspace.state.rejected_messages, workspace.raw)
    loaded_df = workspace.raw.read().select(*MESSAGE_POSITION.names, *READING.names)
    return reprocessed_df.select(
        *MESSAGE_POSITION.names, "old_verdict", "verdict"
    ).join(loaded_df, MESSAGE_POSITION.names, "left")


def tail_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages a second consumer reads after the loader has consumed the topic."""
    workspace = Workspace(spark)
    topic = RecordedDataset(spark, data_dir).topic()
    consume(topic, workspace.raw, workspace.state)
    tail_table = workspace.table("tail", TAIL_SCHEMA)
    tail(topic, workspace.state.position("tail"), tail_table.path).awaitTermination()
    return tail_table.read()


def ingest_both_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a direct load between two consumer runs into one table, and report the route overlap."""
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    replay_batches = workspace.topic.play_back(dataset.messages(), parts=2)
    next(replay_batches)
    consume(workspace.topic, workspace.raw, workspace.state)
    load_responses(
        dataset.responses(), workspace.raw, workspace.state.rejected_responses
    )
    next(replay_batches)
    consume(workspace.topic, workspace.raw, workspace.state)
    return route_overlap(workspace.raw.read())


def replay_missing_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topic twice over the loaded history and return the backfilled rows."""
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    workspace.table("raw", RAW).append(dataset.raw())
    replay_missing(dataset.topic(), workspace.raw, workspace.state.rejected_messages)
    replay_missing(dataset.topic(), workspace.raw, workspace.state.rejected_messages)
    return workspace.raw.read().where(F.col("route") == TOPIC_ROUTE).drop("route")


def hourly_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one cycle on the recorded history, topic and responses, and return the cleaned table."""
    workspace = Workspace(spark)
    dataset = RecordedDataset(spark, data_dir)
    raw_table = _HistoryBackedTable(dataset.raw_table(), workspace.table("raw", RAW))
    workspace.topic.restore(dataset.messages())
    responses_table = dataset.response_table()
    run_cycle(
        responses_table,
        workspace.topic,
        raw_table,
        workspace.cleaned,
        workspace.state,
        replay_clock=True,
    )
    return workspace.cleaned.read()


def _add_stored_counts(partitions_df: DataFrame, workspace: Workspace) -> DataFrame:
    """Add each partition's message counts in the raw table and the quarantine."""
    for name, table in zip(
        _STORED_COUNT_COLUMNS,
        (workspace.raw, workspace.state.rejected_messages),
        strict=True,
    ):
        counts_df = table.read().groupBy("partition_id").agg(F.count("*").alias(name))
        partitions_df = partitions_df.join(counts_df, "partition_id", "left").fillna(
            {name: 0}
        )
    return partitions_df


@dataclass(frozen=True)
class _HistoryBackedTable(Table):
    """An append-only table seeded with ``history``, which is read in place rather than copied."""

    history: Table
    added: Table

    def read(self) -> DataFrame:
        return self.history.read().unionByName(self.added.read())

    def append(self, rows: DataFrame) -> None:
        self.added.append(rows)

    def overwrite(self, rows: DataFrame) -> None:
        raise PermissionError("the recorded history cannot be replaced")


@dataclass(frozen=True)
class _RunTaggingTable(ParquetTable):
    """A table that tags each appended row with the load run number."""

    run: int

    def append(self, rows: DataFrame) -> None:
        super().append(rows.withColumn("load_run", F.lit(self.run)))


@dataclass(frozen=True)
class _FailOnceTopic(ParquetTopic):
    """A topic that raises a connection error on the first streaming read."""

    errors: list[OSError] = field(
        default_factory=lambda: [ConnectionError("planned outage")]
    )

    def stream(self, start: Offsets | None = None) -> DataFrame:
        if self.errors:
            raise self.errors.pop()
        return super().stream(start)


class _FailAfterWriteTable(ParquetTable):
    """A table that raises immediately after an append to simulate a crash."""

    def append(self, rows: DataFrame) -> None:
        super().append(rows)
        raise RuntimeError(_PLANNED_STOP_MESSAGE)
