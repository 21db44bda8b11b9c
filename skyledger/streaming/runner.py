"""Helpers for running a function on each micro-batch of a stream."""

from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skyledger.sources.scratch import scratch_scope

Result = TypeVar("Result")


def build_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that checkpoints to ``checkpoint``.

    With an ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one, it
    processes the data available at startup and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def start_foreach_batch(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, int], None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``handler`` with each micro-batch and its batch ID.

    Spark commits a batch only after ``handler`` returns, so a failed batch is replayed with the
    same ID when the query restarts.
    """
    writer = build_stream_writer(stream, checkpoint, interval).outputMode("update")
    return writer.foreachBatch(scratch_scope()(handler)).start()


def drain(
    stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame], Result]
) -> list[Result]:
    """Process all available data, stop, and return the result of ``handler`` for each batch."""
    results = []
    query = start_foreach_batch(
        stream, checkpoint, lambda batch, _: results.append(handler(batch))
    )
    query.awaitTermination()
    return results
