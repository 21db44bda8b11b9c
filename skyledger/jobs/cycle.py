"""The hourly pipeline run. It works with any scheduler and is safe to retry after a failure."""

import logging
from dataclasses import dataclass

from pyspark.sql import functions as F

from skyledger.jobs.cleaning import CleaningCounts, rebuild_cleaned
from skyledger.jobs.ingest import LoadCounts
from skyledger.sources.state import LoaderState
from skyledger.sources.tables import ParquetTable, Table
from skyledger.sources.topics import Topic
from skyledger.streaming.consumer import consume
from skyledger.streaming.loaders import publish_new_responses

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CycleCounts:
    """Row counts for each stage of one cycle."""

    published: LoadCounts
    consumed: LoadCounts
    cleaned: CleaningCounts


def run_cycle(
    responses: ParquetTable,
    topic: Topic,
    raw: Table,
    cleaned: Table,
    state: LoaderState,
    replay_clock: bool = False,
) -> CycleCounts:
    """Publish new responses, drain the topic into the raw table, and rebuild the cleaned table.

    A failed stage raises before later stages start. The first two checkpoint their progress, so a
    rerun resumes where they stopped. With ``replay_clock``, rows use their recorded timestamps
    instead of the current time, which makes backfills reproducible.
    """
    received_at = F.col("received_at") if replay_clock else None
    published_at = F.col("published_at") if replay_clock else None
    published = publish_new_responses(responses, topic, state, clock=received_at)
    consumed = consume(topic, raw, state, clock=published_at)
    counts = CycleCounts(published, consumed, rebuild_cleaned(raw, cleaned))
    log.info("finished %s", counts)
    return counts
