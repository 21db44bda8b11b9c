"""Reports on the delivery of readings from the weather service via the topic to the raw table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.times import MICROS_PER_SECOND, date_of, epoch_micros
from skyledger.operators.cleaning import (
    LOAD_ORDER,
    deduplicate_messages,
    has_reading_key,
)
from skyledger.operators.decoding import (
    decode_messages,
    decode_responses,
    is_ok,
    with_payload_text,
)
from skyledger.operators.keyed import first_per_key
from skyledger.operators.lookup import LookupTable
from skyledger.operators.series import RunningAggregate, KeyedSeries
from skyledger.schemas import (
    COMMIT,
    DIRECT_ROUTE,
    READING,
    READING_KEY,
    TOPIC_ROUTE,
    VALUE_COLUMNS,
)
from skyledger.sources.commits import get_latest_commits
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import create_local_df


def fetch_retry_outcomes(responses: DataFrame) -> DataFrame:
    """Count fetches per city and day that succeeded first time, succeeded on retry, or failed."""
    attempt_struct = F.struct(
        "attempt", "response_id", "city", "received_at", is_ok().alias("ok")
    )
    fetches_df = (
        decode_responses(responses)
        .groupBy("fetch_id")
        .agg(
            F.min(attempt_struct).alias("first"),
            F.count("*").alias("responses"),
            F.max(is_ok()).alias("any_ok"),
            F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        )
    )
    city = F.col("first.city").alias("city")
    fetch_date = date_of("first.received_at").alias("fetch_date")
    return fetches_df.groupBy(city, fetch_date).agg(
        F.count("*").alias("fetches"),
        F.sum("responses").alias("responses"),
        F.count_if("first.ok").alias("first_try"),
        F.count_if(F.col("any_ok") & ~F.col("first.ok")).alias("recovered"),
        F.count_if(~F.col("any_ok")).alias("lost"),
        F.sum("timeouts").alias("timeouts"),
    )


def consumer_lag(
    messages: DataFrame, commits: DataFrame, groups: Sequence[str] | None = None
) -> DataFrame:
    """Count the unconsumed messages per consumer group and partition.

    Offsets are not contiguous, so messages must be counted. The committed offsets split a partition
    into a few ranges. Each message is counted once, in its range, and a group's lag is the sum of
    the ranges from its committed offset onward. ``groups`` defaults to all that ever committed.
    """
    committed_df = get_latest_commits(commits)
    start = F.col("next_offset")
    end = F.col("_end")
    offset = F.col("msg_offset")
    # A partition's first range has no lower bound, and its last has no upper bound.
    range_starts = F.explode(F.array(F.lit(None), start)).alias("next_offset")
    next_start = F.lead(start).over(Window.partitionBy("partition_id").orderBy(start))
    ranges_df = (
        committed_df.select("partition_id", range_starts)
        .distinct()
        .withColumn("_end", next_start)
    )
    range_counts_df = materialize(
        LookupTable.of(ranges_df, ["partition_id"])
        .join(messages.drop("payload"), "left")
        .where((start.isNull() | (start <= offset)) & (end.isNull() | (offset < end)))
        .groupBy("partition_id", "next_offset")
        .agg(F.count("*").alias("messages"), F.min("published_at").alias("oldest"))
    )

    partition_ids = range_counts_df.agg(F.collect_set("partition_id")).scalar()
    groups_df = commits.select("consumer_group")
    if groups is not None:
        groups_df = create_local_df(commits.sparkSession, zip(groups), groups_df.schema)
    consumers_df = (
        groups_df.distinct()
        .withColumn("partitions", partition_ids)
        .select("consumer_group", F.explode("partitions").alias("partition_id"))
        .join(committed_df, ["consumer_group", "partition_id"], "left")
    )
    lag_window = Window.partitionBy("partition_id").orderBy(
        F.desc_nulls_last("next_offset")
    )
    return (
        consumers_df.unionByName(range_counts_df, allowMissingColumns=True)
        .select(
            *consumers_df.columns,
            F.zeroifnull(F.sum("messages").over(lag_window)).alias("waiting_messages"),
            F.min("oldest").over(lag_window).alias("oldest_waiting_at"),
        )
        .where(F.col("consumer_group").isNotNull())
    )


def offset_rewinds(commits: DataFrame) -> DataFrame:
    """Find commits that rewound a consumer group's offset, causing messages to be reprocessed."""

    def add_previous_offset(df: DataFrame, consumer_window: WindowSpec) -> DataFrame:
        previous_offset = F.lag("next_offset").over(
            consumer_window.orderBy("commit_id")
        )
        return df.withColumn("from_offset", previous_offset)

    commit_log = KeyedSeries.of(commits, "partition_id", along="commit_id")
    return (
        commit_log.with_neighbours(
            add_previous_offset, reach=1, within=["consumer_group"]
        )
        .rows.where(F.col("next_offset") < F.col("from_offset"))
        .select(*COMMIT.names, "from_offset")
    )


def payload_key_drift(messages: DataFrame) -> DataFrame:
    """Count the JSON messages per day that lack a required key or contain an unexpected one.

    A new row in this report is the first sign that a producer has changed its schema.
    """
    actual_keys = F.json_object_keys("payload_text")
    required_keys = F.lit(READING.names)
    drift_columns = {
        "missing": F.array_except(required_keys, actual_keys),
        "unexpected": F.array_except(actual_keys, required_keys),
    }
    return (
        with_payload_text(messages)
        .where("decoded")
        .withColumns({"published_date": date_of("published_at"), **drift_columns})
        .unpivot("published_date", list(drift_columns), "drift", "key_names")
        .withColumn("key_name", F.explode("key_names"))
        .groupBy("published_date", "drift", "key_name")
        .agg(F.count("*").alias("messages"))
    )


def reconcile_topic_with_raw(messages: DataFrame, raw: DataFrame) -> DataFrame:
    """Count readings per day that match, differ, or exist only in the topic or the raw table."""
    values = F.struct(*VALUE_COLUMNS)
    stored_df = first_per_key(raw.where(has_reading_key()), READING_KEY, LOAD_ORDER)
    published_df = deduplicate_messages(
        decode_messages(messages).where(is_ok() & has_reading_key())
    )
    joined_df = stored_df.select(*READING_KEY, values.alias("stored")).join(
        published_df.select(*READING_KEY, values.alias("published")),
        list(READING_KEY),
        "full",
    )
    return joined_df.groupBy(date_of("observed_at").alias("observed_date")).agg(
        F.count_if(F.col("stored") == F.col("published")).alias("matching"),
        F.count_if(F.col("stored") != F.col("published")).alias("differing"),
        F.count_if(F.col("stored").isNull()).alias("topic_only"),
        F.count_if(F.col("published").isNull()).alias("raw_only"),
    )


def route_overlap(raw_with_lineage: DataFrame) -> DataFrame:
    """Count each city's raw rows by ingestion route, and the readings ingested via both routes."""
    route_counts_df = raw_with_lineage.groupBy(*READING_KEY).agg(
        F.count_if(F.col("route") == TOPIC_ROUTE).alias("topic"),
        F.count_if(F.col("route") == DIRECT_ROUTE).alias("direct"),
    )
    return route_counts_df.groupBy("city").agg(
        F.sum("topic").alias("topic_rows"),
        F.sum("direct").alias("direct_rows"),
        F.count("*").alias("readings"),
        F.count_if((F.col("topic") > 0) & (F.col("direct") > 0)).alias(
            "shared_readings"
        ),
    )


def ingest_delays(raw: DataFrame, late_after_s: float = 3600) -> DataFrame:
    """Compute each city's exact median, p95 and maximum delay from observation to first ingestion.

    Percentiles use the nearest-rank method, without interpolation.
    """
    delay_micros = epoch_micros("ingested_at") - epoch_micros("observed_at")
    delays_df = (
        raw.where(has_reading_key() & F.col("ingested_at").isNotNull())
        .groupBy(*READING_KEY)
        .agg(F.min(delay_micros).alias("delay"))
        .drop("observed_at")
    )
    ranked_df = (
        KeyedSeries.of(materialize(delays_df), along="delay")
        .with_totals({"total": F.count("*")})
        .with_running({"rank": RunningAggregate.sum(F.lit(1))})
        .rows
    )
    delay_s = F.col("delay") / MICROS_PER_SECOND
    rank = F.col("rank")
    total = F.col("total")
    return ranked_df.groupBy("city").agg(
        F.count("*").alias("readings"),
        F.count_if(delay_s > late_after_s).alias("late_readings"),
        F.min(F.when(2 * rank >= total, delay_s)).alias("median_delay_s"),
        F.min(F.when(20 * rank >= 19 * total, delay_s)).alias("p95_delay_s"),
        F.max(delay_s).alias("max_delay_s"),
    )
