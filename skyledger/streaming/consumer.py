"""Consume the topic into the raw table for a consumer group.

A group has one committed offset per partition, stored in the commit log. Strict and quarantining
runs both resume from it, and the lag report reads it. Spark's own checkpoint would advance past
every message it has delivered, so it is only used for a single run.

Offsets are committed after their batch has been written, so delivery is at-least-once: a failure
between the write and the commit replays the batch, and cleaning removes the duplicates.
"""

import logging
import time
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from skyledger.jobs.ingest import LoadCounts, add_ingest_metadata, cached
from skyledger.operators.decoding import decode_messages, is_ok
from skyledger.schemas import TOPIC_ROUTE
from skyledger.sources.commits import (
    LOADER_GROUP,
    commit_offsets,
    get_committed_offsets,
)
from skyledger.sources.scratch import create_scratch_dir, scratch_scope
from skyledger.sources.state import LoaderState
from skyledger.sources.tables import Table
from skyledger.sources.topics import Offsets, Topic, filter_before_offsets
from skyledger.streaming.runner import drain

log = logging.getLogger(__name__)

# Backoff delays, in seconds, after consecutive failed reads of the topic.
READ_RETRY_DELAYS_S = (0, 5, 30)
# A strict run validates the first 1/32 of a partition's unread offsets, then the rest if it passes.
VALIDATION_RANGE_DIVISORS = (32, 1)


@dataclass(frozen=True)
class BlockedPartition:
    """The bad message blocking a partition, and the number of pending messages, including it."""

    offset: int
    verdict: str
    waiting: int


@dataclass(frozen=True)
class OffsetResetResult:
    """Whether a committed offset was ``valid``, ``expired``, ``beyond`` the end, or ``none``."""

    committed_offset: int | None
    position_state: str
    start_offset: int
    lost_offsets: int = 0


def consume(
    topic: Topic,
    raw: Table,
    state: LoaderState,
    group: str = LOADER_GROUP,
    clock: Column | None = None,
) -> LoadCounts:
    """Load all unread messages, quarantining bad ones without blocking their partition."""
    return _ConsumerRun(topic, raw, state, group, clock).drain()


def consume_strictly(
    topic: Topic, raw: Table, state: LoaderState, group: str = LOADER_GROUP
) -> dict[int, BlockedPartition]:
    """Load each partition up to its first bad message, and return the blocked partitions.

    Validation runs before loading because batches can arrive out of order. A retry stops at the
    same message; ``consume`` quarantines it and unblocks the partition.
    """
    starts = get_committed_offsets(state.commits.read(), group)
    range_ends = _compute_validation_range_ends(topic.read(starts))
    first_bad = _find_first_bad_messages(topic, starts, range_ends)
    ends = {partition: end for partition, (*_, end) in range_ends.items()}
    blocked_ends = {partition: ends[partition] for partition in first_bad}
    ends |= {partition: bad.msg_offset for partition, bad in first_bad.items()}
    if ends:
        _ConsumerRun(topic, raw, state, group, ends=ends).drain()

    pending_counts = _count_messages_between(topic, ends, blocked_ends)
    blocked = {
        partition: BlockedPartition(*bad, pending_counts[partition])
        for partition, bad in first_bad.items()
    }
    for partition, details in blocked.items():
        log.info("partition %d is held up by %s", partition, details)
    return blocked


def reset_out_of_range_offsets(
    topic: Topic, commits: Table, group: str = LOADER_GROUP
) -> dict[int, OffsetResetResult]:
    """Reset each out-of-range committed offset to its partition's earliest retained offset."""
    committed = get_committed_offsets(commits.read(), group)
    retained_ranges = (
        topic.read()
        .groupBy("partition_id")
        .agg(F.min("msg_offset"), F.max("msg_offset"))
    )
    results, reset_offsets = {}, {}
    for partition, first, last in retained_ranges.collect():
        offset = committed.get(partition)
        if offset is None:
            results[partition] = OffsetResetResult(None, "none", first)
        elif first <= offset <= last + 1:
            results[partition] = OffsetResetResult(offset, "valid", offset)
        else:
            reason = "expired" if offset < first else "beyond"
            results[partition] = OffsetResetResult(
                offset, reason, first, max(first - offset, 0)
            )
            reset_offsets[partition] = first
            log.warning(
                "%s restarts partition %d: %s", group, partition, results[partition]
            )
    commit_offsets(commits, group, reset_offsets)
    return results


@dataclass
class _ConsumerRun:
    """A single run from a group's committed offsets to the end of the topic, or to ``ends``."""

    topic: Topic
    raw: Table
    state: LoaderState
    group: str
    clock: Column | None = None
    ends: Offsets | None = None

    @scratch_scope()
    def drain(self) -> LoadCounts:
        """Load messages, retrying failed reads from the committed offsets. Failed writes raise."""
        self._counts = LoadCounts()
        for delay in (*READ_RETRY_DELAYS_S, None):
            try:
                self._attempt()
                break
            except (PySparkException, OSError) as error:
                if (
                    self._writing
                    or delay is None
                    or isinstance(error, FileNotFoundError)
                ):
                    raise
                log.warning(
                    "reading the topic failed; going on in %d s: %.300s", delay, error
                )
                time.sleep(delay)
        log.info(
            "processed %d messages", self._counts.delivered + self._counts.quarantined
        )
        return self._counts

    def _attempt(self) -> None:
        self._writing, self._uncommitted, self._reached = False, Counter(), {}
        self._position = dict(
            get_committed_offsets(self.state.commits.read(), self.group)
        )
        stream = self.topic.stream(self._position)
        if self.ends is not None:
            stream = filter_before_offsets(stream, self.ends)
        drain(stream, create_scratch_dir(stream.sparkSession), self._load)

    def _load(self, messages: DataFrame) -> None:
        with cached(decode_messages(messages)) as batch:
            by_partition = batch.rows.groupBy("partition_id")
            partition_stats = by_partition.agg(
                F.count("*"), F.max("msg_offset") + 1
            ).collect()
            if not partition_stats:
                return
            self._writing = True
            batch.set_aside(self.state.rejected_messages)
            self.raw.append(
                add_ingest_metadata(batch.accepted, TOPIC_ROUTE, self.clock)
            )
        self._counts += batch.counts
        for partition, count, end in partition_stats:
            self._uncommitted[partition] += count
            self._reached[partition] = max(end, self._reached.get(partition, end))
        self._commit()
        self._writing = False

    def _commit(self) -> None:
        """Commit each partition's end offset, unless an earlier message is still to be loaded."""
        to_commit = {
            partition: self._reached[partition] for partition in self._uncommitted
        }
        if not self.topic.delivers_in_order:
            retained_counts = _count_messages_between(
                self.topic, self._position, to_commit
            )
            to_commit = {
                partition: end
                for partition, end in to_commit.items()
                if retained_counts[partition] <= self._uncommitted[partition]
            }
        commit_offsets(self.state.commits, self.group, to_commit)
        self._position |= to_commit
        for partition in to_commit:
            del self._uncommitted[partition]


def _compute_validation_range_ends(unread: DataFrame) -> dict[int, list[int]]:
    """Return each partition's validation range end offsets. The last is the partition's end."""
    offset_ranges = unread.groupBy("partition_id").agg(
        F.min("msg_offset"), F.max("msg_offset")
    )
    return {
        partition: [
            first + (last - first) // divisor + 1
            for divisor in VALIDATION_RANGE_DIVISORS
        ]
        for partition, first, last in offset_ranges.collect()
    }


def _find_first_bad_messages(
    topic: Topic, starts: Offsets, range_ends: Mapping[int, Sequence[int]]
) -> dict[int, Row]:
    """Return each partition's first bad offset and its verdict. Later ranges are not decoded."""
    first_bad = {}
    for current_ends in zip(*range_ends.values(), strict=True):
        partition_ends = zip(range_ends, current_ends, strict=True)
        ends = {
            partition: end
            for partition, end in partition_ends
            if partition not in first_bad
        }
        if not ends:
            break
        bad_messages = decode_messages(
            filter_before_offsets(topic.read(starts), ends)
        ).where(~is_ok())
        first_per_partition = bad_messages.groupBy("partition_id").agg(
            F.min(F.struct("msg_offset", "verdict"))
        )
        first_bad.update(first_per_partition.collect())
        starts = {**starts, **ends}
    return first_bad


def _count_messages_between(topic: Topic, starts: Offsets, ends: Offsets) -> Counter:
    counts = (
        filter_before_offsets(topic.read(starts), ends).groupBy("partition_id").count()
    )
    return Counter(dict(counts.collect()))
