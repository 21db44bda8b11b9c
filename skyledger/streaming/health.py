"""Hourly ingestion health metrics for the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.times import truncate_to_hour, hours_interval
from skyledger.jobs.ingest import ValidatedBatch
from skyledger.operators.cleaning import has_reading_key
from skyledger.operators.decoding import is_ok
from skyledger.schemas import LONG, READING_KEY, TIME, build_schema
from skyledger.sources.scratch import materialize
from skyledger.streaming.views import HISTORY, BatchView, keyed_arrivals, remember

LATE_AFTER_HOURS = 1

HEALTH_COUNT_COLUMNS = (
    "messages",
    "rejected",
    "keyless",
    "repeated",
    "late",
    "on_time",
)
HEALTH_SCHEMA = build_schema(
    hour_start=TIME, **dict.fromkeys(HEALTH_COUNT_COLUMNS, LONG)
)


class IngestHealth(BatchView):
    """Counts of rejected, keyless, duplicate, late and on-time messages per publish hour.

    Each batch adds its deltas to the stored counts. Each row records the last batch ID applied to
    it, so replaying a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = self.day_table("history", build_schema(HISTORY, batch_id=LONG))
        self.table = self.keyed_table(
            "health", build_schema(HEALTH_SCHEMA, batch_id=LONG), ["hour_start"]
        )

    def update(self, batch: ValidatedBatch, batch_id: int) -> None:
        new_messages = keyed_arrivals(batch).withColumn("batch_id", F.lit(batch_id))
        message_history = remember(self.history, new_messages, READING_KEY)

        # Count every keyed message as a duplicate; the deltas reclassify each reading's first one.
        batch_counts = batch.rows.select(
            truncate_to_hour("published_at").alias("hour_start"),
            F.lit(1).alias("messages"),
            (~is_ok()).cast("int").alias("rejected"),
            (is_ok() & ~has_reading_key()).cast("int").alias("keyless"),
            (is_ok() & has_reading_key()).cast("int").alias("repeated"),
        )
        first_message_deltas = _compute_first_message_deltas(message_history, batch_id)
        deltas = materialize(_merge_hourly_counts(batch_counts, first_message_deltas))
        stored = self.table.read()
        already_applied = stored.where(F.col("batch_id") >= batch_id)
        pending_deltas = deltas.join(already_applied, "hour_start", "left_anti")
        current_counts = stored.join(pending_deltas, "hour_start", "left_semi")
        updated_counts = _merge_hourly_counts(current_counts, pending_deltas)
        self.table.upsert(updated_counts.withColumn("batch_id", F.lit(batch_id)))

    def read(self) -> DataFrame:
        return self.table.read().select(*HEALTH_SCHEMA.names)


def _compute_first_message_deltas(messages: DataFrame, batch_id: int) -> DataFrame:
    """Emit +1 for each reading's current first message and -1 for its first before this batch."""
    is_earlier_batch = F.col("batch_id") < batch_id
    first_messages = (
        messages.groupBy(*READING_KEY)
        .agg(
            F.min("published_at").alias("now"),
            F.min(F.when(is_earlier_batch, F.col("published_at"))).alias("before"),
        )
        .selectExpr(
            "observed_at", "stack(2, 1, now, -1, before) AS (sign, published_at)"
        )
        .where(F.col("published_at").isNotNull())
    )
    sign = F.col("sign")
    is_late = F.col("published_at") > F.col("observed_at") + hours_interval(
        LATE_AFTER_HOURS
    )
    return first_messages.select(
        truncate_to_hour("published_at").alias("hour_start"),
        (-sign).alias("repeated"),
        F.when(is_late, sign).alias("late"),
        F.when(~is_late, sign).alias("on_time"),
    )


def _merge_hourly_counts(counts: DataFrame, deltas: DataFrame) -> DataFrame:
    sums = (F.zeroifnull(F.sum(name)).alias(name) for name in HEALTH_COUNT_COLUMNS)
    return (
        counts.unionByName(deltas, allowMissingColumns=True)
        .groupBy("hour_start")
        .agg(*sums)
    )
