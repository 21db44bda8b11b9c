"""Reconcile the stream of API responses with the stream of published messages."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from skyledger.functions.times import MICROS_PER_MINUTE, epoch_micros
from skyledger.operators.cleaning import has_reading_key
from skyledger.operators.decoding import decode_messages, decode_responses, is_ok
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import LONG, READING_KEY, STRING, TIME, build_schema
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import ParquetTable
from skyledger.sources.topics import Topic
from skyledger.streaming.runner import start_foreach_batch
from skyledger.streaming.views import View, remember

DELIVERY_TIMEOUT_MICROS = 10 * MICROS_PER_MINUTE

UNDELIVERED_SCHEMA = build_schema(
    response_id=LONG, city=STRING, observed_at=TIME, received_at=TIME
)
DELIVERIES_SCHEMA = build_schema(
    city=STRING, observed_at=TIME, slot=LONG, earliest=LONG, latest=LONG
)


class LostDeliveries(View):
    """Fetched readings that were not published to the topic within ten minutes.

    Either stream can lag the other by any amount, which rules out a watermarked join. A response
    is listed as undelivered from the time it is processed until a matching message is processed.
    """

    def __init__(
        self, spark: SparkSession, folder: str, responses: ParquetTable
    ) -> None:
        super().__init__(spark, folder)
        self.responses = responses
        self.deliveries = self.day_table("deliveries", DELIVERIES_SCHEMA)
        self.table = self.keyed_table(
            "undelivered", UNDELIVERED_SCHEMA, ["response_id", *READING_KEY]
        )

    def _start(self, topic: Topic, interval: str | None) -> StreamingQuery:
        fetched = decode_responses(self.responses.stream()).where(
            is_ok() & has_reading_key()
        )
        published = decode_messages(topic.stream()).where(is_ok() & has_reading_key())
        events = fetched.select(*UNDELIVERED_SCHEMA.names).unionByName(
            published.select(*READING_KEY, "published_at"), allowMissingColumns=True
        )
        return start_foreach_batch(events, self.checkpoint, self._take_in, interval)

    def read(self) -> DataFrame:
        return self.table.read()

    def _take_in(self, events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        is_response = F.col("response_id").isNotNull()
        new_buckets = _aggregate_delivery_buckets(events.where(~is_response))
        buckets = remember(self.deliveries, new_buckets, READING_KEY, groups=events)

        stored_undelivered = self.table.read([])
        if not self.table.is_new():
            affected_keys = LookupTable.of_keys(events, READING_KEY)
            days = self.table.base.partitions_of(affected_keys.rows)
            stored_undelivered = materialize(
                self.table.read(days, affected_keys.matching)
            )
        responses = (
            events.where(is_response)
            .select(*UNDELIVERED_SCHEMA.names)
            .union(stored_undelivered)
        )
        self.table.upsert(
            _find_undelivered(responses, buckets), deletions=stored_undelivered
        )


def _aggregate_delivery_buckets(messages: DataFrame) -> DataFrame:
    """Return each reading's earliest and latest publish time per ten-minute bucket.

    Any ten-minute window containing a message from a bucket also contains one of these two, so one
    row per bucket is enough even for a heavily duplicated reading.
    """
    published_micros = epoch_micros("published_at")
    return messages.groupBy(
        *READING_KEY, _bucket_start(published_micros).alias("slot")
    ).agg(
        F.min(published_micros).alias("earliest"),
        F.max(published_micros).alias("latest"),
    )


def _find_undelivered(responses: DataFrame, buckets: DataFrame) -> DataFrame:
    """Return responses with no message within the timeout, in their own bucket or the next."""
    same_bucket = buckets.drop("earliest")
    next_bucket = buckets.drop("latest").withColumn(
        "slot", F.col("slot") - DELIVERY_TIMEOUT_MICROS
    )
    join_key = [*READING_KEY, "slot"]
    candidates = (
        same_bucket.unionByName(next_bucket, allowMissingColumns=True)
        .groupBy(*join_key)
        .agg(F.max("latest").alias("latest"), F.min("earliest").alias("earliest"))
    )
    received_micros = epoch_micros("received_at")
    joined = LookupTable.of(candidates, join_key).join(
        responses.withColumn("slot", _bucket_start(received_micros)), "left"
    )
    is_delivered = (F.col("latest") >= received_micros) | (
        F.col("earliest") <= received_micros + DELIVERY_TIMEOUT_MICROS
    )
    return (
        joined.where(~is_delivered.eqNullSafe(True))
        .select(*UNDELIVERED_SCHEMA.names)
        .distinct()
    )


def _bucket_start(micros: Column) -> Column:
    return micros - F.pmod(micros, F.lit(DELIVERY_TIMEOUT_MICROS))
