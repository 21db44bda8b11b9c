"""Streaming queries that publish new API responses, load them directly, or tail the topic.

Delivery is at-least-once: a failure between a write and its checkpoint replays the batch, and
cleaning removes the duplicates. Batches use plain appends rather than a streaming file sink, whose
metadata log would hide from readers the rows that other loaders add to the same table.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import StreamingQuery

from skyledger.jobs.ingest import LoadCounts, load_responses, publish_responses
from skyledger.operators.decoding import with_payload_text
from skyledger.schemas import BOOLEAN, MESSAGE_POSITION, STRING, build_schema
from skyledger.sources.console import print_rows
from skyledger.sources.state import LoaderState
from skyledger.sources.tables import ParquetTable, Table
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import build_stream_writer, drain, start_foreach_batch

TAIL_SCHEMA = build_schema(MESSAGE_POSITION, decoded=BOOLEAN, payload_text=STRING)


def publish_new_responses(
    responses: ParquetTable,
    topic: Topic,
    state: LoaderState,
    clock: Column | None = None,
) -> LoadCounts:
    """Publish the responses stored since the last run."""

    def publish_batch(batch: DataFrame) -> LoadCounts:
        return publish_responses(batch, topic, state.rejected_responses, clock)

    return sum(
        drain(responses.stream(), state.position("publisher"), publish_batch),
        LoadCounts(),
    )


def load_new_responses(
    responses: ParquetTable, raw: Table, state: LoaderState
) -> LoadCounts:
    """Append the responses stored since the last run to the raw table, bypassing the topic."""

    def load_batch(batch: DataFrame) -> LoadCounts:
        return load_responses(batch, raw, state.rejected_responses)

    return sum(
        drain(responses.stream(), state.position("direct"), load_batch), LoadCounts()
    )


def tail(
    topic: Topic,
    checkpoint: str,
    output: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Stream payloads and their offsets to the console or to the Parquet directory ``output``.

    The query has its own checkpoint, so it is independent of the loader's offsets.
    """
    messages = with_payload_text(topic.stream()).select(*TAIL_SCHEMA.names)
    if output is None:
        return start_foreach_batch(
            messages, checkpoint, lambda batch, _: print_rows(batch), interval
        )
    return (
        build_stream_writer(messages, checkpoint, interval)
        .format("parquet")
        .start(output)
    )
