"""Streaming aggregation views with one row per city or partition in Spark's state store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.codes import weather_label
from skyledger.functions.times import epoch_micros
from skyledger.operators.cleaning import TOPIC_ORDER, has_reading_key
from skyledger.operators.decoding import decode_messages, is_ok
from skyledger.schemas import LONG, READING, STRING, TIME, VALUE_COLUMNS, build_schema
from skyledger.sources.tables import ParquetTable
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import build_stream_writer, start_foreach_batch
from skyledger.streaming.views import View

CONDITIONS_SCHEMA = build_schema(READING, weather_description=STRING, published_at=TIME)
AUDIT_SCHEMA = build_schema(
    partition_id=LONG,
    messages=LONG,
    first_offset=LONG,
    last_offset=LONG,
    skipped_offsets=LONG,
    payload_bytes=LONG,
    rejected=LONG,
    last_published_at=TIME,
)


class LiveConditions(View):
    """The latest reading for each city. Older readings and later duplicates never replace it."""

    def __init__(self, spark: SparkSession, folder: str, num_buckets: int = 8) -> None:
        super().__init__(spark, folder)
        self.table = self.city_table(
            "conditions", CONDITIONS_SCHEMA, ["city"], num_buckets
        )

    def _start(self, topic: Topic, interval: str | None) -> StreamingQuery:
        sort_key = (-epoch_micros("observed_at")).alias("age")
        latest_df = (
            decode_messages(topic.stream())
            .where(is_ok() & has_reading_key())
            .groupBy("city")
            .agg(
                F.min(
                    F.struct(sort_key, *TOPIC_ORDER, "observed_at", *VALUE_COLUMNS)
                ).alias("newest")
            )
            .select("city", "newest.*")
            .withColumn("weather_description", weather_label())
        )
        return start_foreach_batch(latest_df, self.checkpoint, self._store, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.upsert(batch_df)


class TopicAudit(View):
    """Per-partition message count, offset range, offset gaps, payload bytes and rejected count."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = ParquetTable(spark, f"{folder}/audit", AUDIT_SCHEMA).create()

    def _start(self, topic: Topic, interval: str | None) -> StreamingQuery:
        offset_range_size = F.max("msg_offset") - F.min("msg_offset") + 1
        stats_df = (
            decode_messages(topic.stream())
            .groupBy("partition_id")
            .agg(
                F.count("*").alias("messages"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                (offset_range_size - F.count("*")).alias("skipped_offsets"),
                F.sum(F.zeroifnull(F.octet_length("payload"))).alias("payload_bytes"),
                F.count_if(~is_ok()).alias("rejected"),
                F.max("published_at").alias("last_published_at"),
            )
        )
        writer = build_stream_writer(stats_df, self.checkpoint, interval).outputMode(
            "complete"
        )
        return writer.foreachBatch(self._store).start()

    def read(self) -> DataFrame:
        return self.table.read()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.overwrite(batch_df)
