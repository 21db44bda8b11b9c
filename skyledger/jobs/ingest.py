"""Batch ingestion of responses into the raw table or topic, and of messages into the raw table."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_now
from skyledger.operators.cleaning import deduplicate_messages
from skyledger.operators.decoding import (
    decode_messages,
    decode_responses,
    encode_payload,
    is_ok,
)
from skyledger.operators.keyed import anti_join
from skyledger.schemas import DIRECT_ROUTE, MESSAGE_POSITION, READING_KEY, TOPIC_ROUTE
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.tables import Table
from skyledger.sources.topics import Topic

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadCounts:
    """The number of rows a load delivered and quarantined."""

    delivered: int = 0
    quarantined: int = 0

    def __add__(self, other: "LoadCounts") -> "LoadCounts":
        return LoadCounts(
            self.delivered + other.delivered, self.quarantined + other.quarantined
        )


@dataclass(frozen=True)
class ValidatedBatch:
    """Decoded rows with their valid and invalid counts."""

    rows: DataFrame
    counts: LoadCounts

    @property
    def accepted(self) -> DataFrame:
        """The rows that passed validation."""
        return self.rows.where(is_ok())

    def set_aside(self, quarantine: Table) -> None:
        """Append the invalid rows to the quarantine table."""
        if self.counts.quarantined:
            quarantine.append(self.rows.where(~is_ok()))


@contextmanager
def cached(decoded: DataFrame) -> Iterator[ValidatedBatch]:
    """Cache and count the decoded rows, so that each payload is parsed only once.

    Only invalid rows keep their original payload, which accounts for most of a row's size.
    """
    payload_columns = [name for name in ("payload", "body") if name in decoded.columns]
    df = decoded.withColumns(
        {name: F.when(~is_ok(), F.col(name)) for name in payload_columns}
    ).persist()
    try:
        yield ValidatedBatch(
            df, LoadCounts(*df.agg(F.count_if(is_ok()), F.count_if(~is_ok())).first())
        )
    finally:
        df.unpersist()


@contextmanager
def screen(decoded: DataFrame, quarantine: Table) -> Iterator[ValidatedBatch]:
    """Quarantine the invalid rows and yield the cached batch."""
    with cached(decoded) as batch:
        batch.set_aside(quarantine)
        yield batch


def add_ingest_metadata(
    readings: DataFrame, route: str, clock: Column | None = None
) -> DataFrame:
    """Add ``route`` and ``ingested_at`` to decoded readings. ``clock`` defaults to now, in UTC."""
    missing_columns = {
        name: F.lit(None)
        for name in MESSAGE_POSITION.names
        if name not in readings.columns
    }
    ingested_at = utc_now() if clock is None else clock
    return readings.withColumns(
        {**missing_columns, "route": F.lit(route), "ingested_at": ingested_at}
    )


def load_responses(responses: DataFrame, raw: Table, quarantine: Table) -> LoadCounts:
    """Append the reading from each valid response to the raw table, without deduplicating."""
    with screen(decode_responses(responses), quarantine) as batch:
        raw.append(add_ingest_metadata(batch.accepted, DIRECT_ROUTE))
    log.info("loaded answers: %s", batch.counts)
    return batch.counts


def publish_responses(
    responses: DataFrame, topic: Topic, quarantine: Table, clock: Column | None = None
) -> LoadCounts:
    """Publish the reading from each valid response as a JSON message, without deduplicating."""
    published_at = utc_now() if clock is None else clock
    message_columns = encode_payload().alias("payload"), published_at.alias(
        "published_at"
    )
    with screen(decode_responses(responses), quarantine) as batch:
        topic.publish(batch.accepted.select(*message_columns))
    log.info("published answers: %s", batch.counts)
    return batch.counts


def load_messages(
    messages: DataFrame, raw: Table, quarantine: Table, clock: Column | None = None
) -> LoadCounts:
    """Append the reading from each valid message to the raw table, without deduplicating."""
    with screen(decode_messages(messages), quarantine) as batch:
        raw.append(add_ingest_metadata(batch.accepted, TOPIC_ROUTE, clock))
    log.info("loaded messages: %s", batch.counts)
    return batch.counts


@scratch_scope()
def replay_missing(topic: Topic, raw: Table, quarantine: Table) -> LoadCounts:
    """Replay the topic, appending the first message for each reading missing from the raw table."""
    with screen(decode_messages(topic.read()), quarantine) as batch:
        existing_keys = raw.read().select(*READING_KEY).distinct()
        missing = materialize(
            anti_join(deduplicate_messages(batch.accepted), existing_keys, READING_KEY)
        )
    raw.append(add_ingest_metadata(missing, TOPIC_ROUTE))
    counts = LoadCounts(missing.count(), batch.counts.quarantined)
    log.info("replayed the topic: %s", counts)
    return counts
