"""Compaction of the small files that hourly loads write to a raw table partitioned by day."""

import logging
import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from skyledger.functions.times import date_of
from skyledger.schemas import DATE, LONG, STRING, build_schema
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.scratch import materialize, create_scratch_dir, scratch_scope
from skyledger.sources.tables import (
    RowCountMismatch,
    conform_to_schema,
    create_local_df,
)

log = logging.getLogger(__name__)

# Partitions whose files average at least this size are not worth rewriting.
SMALL_FILE_BYTES = 16 * 1024 * 1024
TARGET_FILE_BYTES = 64 * 1024 * 1024

INVENTORY_SCHEMA = build_schema(
    partition=STRING, ingest_date=DATE, files=LONG, bytes=LONG, rows=LONG
)


def append_by_hour(table: PartitionedTable, df: DataFrame) -> None:
    """Backfill raw rows in the hourly load layout, with separate files per ``ingested_at`` hour."""
    partition_columns = {table.column: table.value, "hour": F.hour("ingested_at")}
    rebalanced = (
        conform_to_schema(df, table.schema)
        .withColumns(partition_columns)
        .hint("rebalance", *partition_columns)
    )
    rebalanced.write.parquet(table.path, "append", partitionBy=list(partition_columns))


def file_inventory(table: PartitionedTable) -> DataFrame:
    """Return the number of data ``files``, ``bytes`` and ``rows`` for each ingest date."""
    if not table.partitions():
        return create_local_df(table.spark, [], INVENTORY_SCHEMA)
    per_file = table.read().groupBy(
        table.partition_name().alias("partition"),
        date_of("ingested_at").alias("ingest_date"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
    )
    return (
        per_file.count()
        .groupBy("partition", "ingest_date")
        .agg(
            F.count("*").alias("files"),
            F.sum("size").alias("bytes"),
            F.sum("count").alias("rows"),
        )
    )


@scratch_scope()
def compact(
    table: PartitionedTable, small_file_bytes: int = SMALL_FILE_BYTES
) -> list[str]:
    """Compact partitions with multiple small files, keeping every row, and return their names.

    The original files are replaced only after the staged copy's row count has been verified.
    Only small partitions are shuffled.
    """
    table.recover()
    is_fragmented = (F.col("files") > 1) & (
        F.col("bytes") < F.col("files") * small_file_bytes
    )
    days = file_inventory(table).where(is_fragmented).drop("ingest_date").collect()
    partitions = sorted(day.partition for day in days)
    expected_count = sum(day.rows for day in days)
    large_days = [day for day in days if table.is_large(day.rows, 1)]
    staged_small = materialize(
        table.read(set(partitions) - {day.partition for day in large_days})
    )
    staged_large = _compact_partitions(table, large_days) if large_days else None
    if (
        count := staged_small.count() + (staged_large.count() if large_days else 0)
    ) != expected_count:
        raise RowCountMismatch(f"expected {expected_count} rows but copied {count}")
    table.replace(partitions, staged_small, grouped=staged_large)
    log.info("compacted %d rows in %d days", expected_count, len(partitions))
    return partitions


def _compact_partitions(table: PartitionedTable, days: Sequence[Row]) -> DataFrame:
    """Stage a compacted copy of each daily partition, using ``coalesce`` to avoid a shuffle."""
    spark = table.spark
    staging_dir = create_scratch_dir(table.spark)

    def stage_partition(day: Row) -> None:
        num_files = min(day.files, math.ceil(day.bytes / TARGET_FILE_BYTES))
        table.read([day.partition]).coalesce(num_files).write.parquet(
            f"{staging_dir}/of-{day.partition}"
        )

    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(stage_partition), day)
            for day in days
        ]:
            future.result()
    return spark.read.schema(table.schema).parquet(
        staging_dir, recursiveFileLookup=True
    )
