"""The readings topic, backed by Kafka or a Parquet directory.

Both implementations return rows matching ``schemas.MESSAGE`` and publish rows that have
``payload`` and ``published_at`` columns.
"""

import json
import math
from collections.abc import Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field
from itertools import batched, pairwise
from typing import ClassVar, Protocol, Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger import schemas
from skyledger.functions.times import to_utc_ntz
from skyledger.sources import files
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import ParquetTable, create_local_df

KAFKA_BATCH_MESSAGES = 20_000_000
_KAFKA_EARLIEST = -2
# Every message is evaluated against each range predicate, so their number must stay bounded.
MAX_OFFSET_RANGES = 16
# Merged ranges enumerate their partitions. More ranges generate a method too large to JIT-compile.
_MERGED_RANGE_COUNT = 3

# Maps partition ID to the next offset to read. Has at most one entry per topic partition.
Offsets = Mapping[int, int]


class Topic(Protocol):
    """The interface that jobs use to consume from and publish to a topic."""

    # Whether each partition's offsets never decrease from one micro-batch to the next.
    delivers_in_order: ClassVar[bool]

    def read(self, start_offsets: Offsets | None = None) -> DataFrame:
        """Read retained messages from ``start_offsets``. Unlisted partitions are read in full."""

    def stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        """Stream the messages of ``read`` and all later ones in micro-batches of bounded size."""

    def publish(self, messages: DataFrame) -> None:
        """Publish messages without keys. Raises if the write fails."""


def filter_from_offsets(messages: DataFrame, offsets: Offsets | None) -> DataFrame:
    """Keep messages at or after their partition's offset. Unlisted partitions are kept in full.

    The filter uses simple range predicates, so Parquet statistics can skip data already consumed.
    With many partitions, adjacent ones share a merged range and an anti join removes the false
    positives.
    """
    if not offsets:
        return messages
    groups = _group_partitions_for_pushdown(offsets)
    predicates = [f"partition_id < {min(offsets)} OR partition_id > {max(offsets)}"]
    for group in groups:
        in_group = f"partition_id >= {group[0]} AND partition_id <= {group[-1]}"
        is_contiguous = group[-1] - group[0] < len(group)
        min_offset = min(offsets[partition] for partition in group)
        predicates.append(
            f"{in_group} AND msg_offset >= {min_offset}" if is_contiguous else in_group
        )
    for (*_, low), (high, *_) in pairwise(groups):
        if high > low + 1:
            predicates.append(f"partition_id > {low} AND partition_id < {high}")
    is_before_start = F.col("msg_offset") < F.col("_bound")
    return _apply_residual_offset_filter(
        messages.where(" OR ".join(predicates)), offsets, is_before_start
    )


def filter_before_offsets(messages: DataFrame, offsets: Offsets) -> DataFrame:
    """Keep messages before their partition's offset. Unlisted partitions are dropped."""
    predicates = (
        f"partition_id IN ({', '.join(map(str, group))})"
        f" AND msg_offset < {max(offsets[partition] for partition in group)}"
        for group in _group_partitions_for_pushdown(offsets)
    )
    is_past_end = F.col("msg_offset") >= F.col("_bound")
    return _apply_residual_offset_filter(
        messages.where(" OR ".join(predicates) or "false"), offsets, is_past_end
    )


def _group_partitions_for_pushdown(offsets: Offsets) -> list[tuple[int, ...]]:
    group_size = (
        1
        if len(offsets) <= MAX_OFFSET_RANGES
        else math.ceil(len(offsets) / _MERGED_RANGE_COUNT)
    )
    return list(batched(sorted(offsets), group_size))


def _apply_residual_offset_filter(
    messages: DataFrame, offsets: Offsets, out_of_range: Column
) -> DataFrame:
    """Drop the false positives of merged range predicates with a broadcast anti join.

    ``out_of_range`` compares a message with its partition's offset, available as ``_bound``.
    """
    if len(offsets) <= MAX_OFFSET_RANGES:
        return messages
    schema = schemas.build_schema(_partition=schemas.LONG, _bound=schemas.LONG)
    bounds_df = F.broadcast(
        create_local_df(messages.sparkSession, offsets.items(), schema)
    )
    return messages.join(
        bounds_df, (F.col("partition_id") == F.col("_partition")) & out_of_range, "anti"
    )


@dataclass(frozen=True)
class ParquetTopic:
    """A Parquet-backed topic. ``options`` such as ``maxBytesPerTrigger`` set the batch size."""

    delivers_in_order: ClassVar[bool] = False

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    @property
    def _table(self) -> ParquetTable:
        return ParquetTable(self.spark, self.path, schemas.MESSAGE)

    def create(self) -> Self:
        """Create an empty topic if it does not exist, and return ``self``."""
        self._table.create()
        return self

    def read(self, start_offsets: Offsets | None = None) -> DataFrame:
        return filter_from_offsets(self._table.read(), start_offsets)

    def stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        return filter_from_offsets(self._table.stream(self.options), start_offsets)

    def publish(self, messages: DataFrame) -> None:
        """Publish to one topic partition per write task, at offsets above all existing ones."""
        base_offset = self._first_free_offset()
        partition_id = F.spark_partition_id().cast("long")
        row_index = F.monotonically_increasing_id() - F.shiftleft(partition_id, 33)
        position_cols = {
            "partition_id": partition_id,
            "msg_offset": row_index + base_offset,
        }
        self.restore(messages.withColumns(position_cols))

    def restore(self, messages: DataFrame) -> None:
        """Append recorded messages, preserving their partitions and offsets."""
        self._table.append(messages)

    def play_back(self, messages: DataFrame, parts: int) -> Iterator[int]:
        """Replay messages in ``parts`` equal offset ranges per partition, yielding after each."""
        range_size = F.floor((F.max("msg_offset") - F.min("msg_offset")) / parts) + 1
        agg_exprs = F.min("msg_offset").alias("first"), range_size.alias("span")
        ranges_df = materialize(messages.groupBy("partition_id").agg(*agg_exprs))
        joined_df = messages.join(F.broadcast(ranges_df), "partition_id")
        for part in range(parts):
            self.restore(joined_df.where(f"(msg_offset - first) div span = {part}"))
            yield part

    def _first_free_offset(self) -> int:
        """Return the next unused offset, saving it so that later calls can skip older files."""
        high_water_mark = max(
            files.list_numeric_names(self.spark, f"{self.path}/_offsets"), default=0
        )
        new_messages = (
            self.create().read().where(F.col("msg_offset") >= high_water_mark)
        )
        next_offset = new_messages.agg(
            F.coalesce(F.max("msg_offset") + 1, F.lit(high_water_mark))
        ).first()[0]
        files.make_dirs(self.spark, f"{self.path}/_offsets/{next_offset}")
        return next_offset


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. ``options`` are passed to Spark's Kafka connector, which must be installed.

    Reading from an offset that is no longer retained fails, so data loss is never silent.
    ``reset_out_of_range_offsets`` logs the loss and lets the consumer group resume.
    """

    delivers_in_order: ClassVar[bool] = True

    spark: SparkSession
    name: str
    options: Mapping[str, str] = field(repr=False)

    def read(self, start_offsets: Offsets | None = None) -> DataFrame:
        return from_kafka(
            self.spark.read.format("kafka").load(**self.subscription(start_offsets))
        )

    def stream(self, start_offsets: Offsets | None = None) -> DataFrame:
        options = {
            "maxOffsetsPerTrigger": str(KAFKA_BATCH_MESSAGES),
            **self.subscription(start_offsets),
        }
        return from_kafka(self.spark.readStream.format("kafka").load(**options))

    def publish(self, messages: DataFrame) -> None:
        to_kafka(messages).write.format("kafka").options(
            **self.options, topic=self.name
        ).save()

    def subscription(self, start_offsets: Offsets | None = None) -> dict[str, str]:
        """Build the connector options for reading from ``start_offsets``."""
        # The record limit splits a hot partition across several tasks.
        defaults = {"startingOffsets": "earliest", "maxRecordsPerPartition": "1000000"}
        options = {"subscribe": self.name, **defaults, **self.options}
        if start_offsets:
            partition_offsets = {
                partition: start_offsets.get(partition, _KAFKA_EARLIEST)
                for partition in range(self._partition_count())
            }
            options["startingOffsets"] = json.dumps({self.name: partition_offsets})
        return options

    def _partition_count(self) -> int:
        kafka_keys = [key for key in self.options if key.startswith("kafka.")]
        client_config = {
            key.removeprefix("kafka."): self.options[key] for key in kafka_keys
        }
        admin = getattr(
            self.spark._jvm, "org.apache.kafka.clients.admin.AdminClient"
        ).create(client_config)
        with closing(admin):
            return len(
                admin.describeTopics([self.name])
                .allTopicNames()
                .get()[self.name]
                .partitions()
            )


def from_kafka(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to the message schema."""
    return records.select(
        F.col("partition").cast("long").alias("partition_id"),
        F.col("offset").alias("msg_offset"),
        to_utc_ntz(F.col("timestamp")).alias("published_at"),
        F.col("value").alias("payload"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records. Kafka assigns partition, offset and timestamp."""
    return messages.select(F.col("payload").alias("value"))
