"""Partitioned Parquet tables that support recoverable overwrites of individual partitions."""

import uuid
from collections.abc import Collection
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.functions.times import date_of
from skyledger.operators.layout import heavy_rows, compute_task_count
from skyledger.sources import files
from skyledger.sources.tables import Table, conform_to_schema, create_local_df

# The name Spark gives the partition of rows whose partition value is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_SWAPS_DIR = "_swaps"
_RECOVERED_MARKER = ".recovered"
# Prefix of the directory where Spark stages a dynamic overwrite before renaming it into place.
_SPARK_STAGING_PREFIX = ".spark-staging-"

# Per-task limits for ``load``: each task sorts its rows in memory and writes a file per partition.
_LOADED_ROWS_PER_TASK = 500_000, 3_000_000
_MAX_FILES_PER_TASK = 400


@dataclass(frozen=True, eq=False)
class PartitionedTable(Table):
    """A single-writer table stored as Hive-style ``<column>=<value>`` partitions.

    Other clients read the directory as plain Parquet. Partitions are identified by the value in
    their directory name, and partition lists are small: one entry per calendar day or hash bucket.

    ``replace`` uses Spark's dynamic partition overwrite, which writes each partition once and then
    swaps them in sequentially. An interruption leaves each partition either old or new, with at
    most one missing. The writer restores that one with ``recover``. Reads have no side effects.
    """

    spark: SparkSession
    path: str
    schema: StructType
    column: str
    value: Column

    @classmethod
    def by_day(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        timestamp_col: str = "observed_at",
    ) -> Self:
        """Return a table partitioned by the date of ``timestamp_col``."""
        return cls(spark, path, schema, "day", date_of(timestamp_col))

    @classmethod
    def by_hash(
        cls,
        spark: SparkSession,
        path: str,
        schema: StructType,
        key: str,
        num_buckets: int,
    ) -> Self:
        """Return a table hash-partitioned by ``key`` into a fixed number of buckets."""
        return cls(
            spark, path, schema, "bucket", F.pmod(F.xxhash64(key), F.lit(num_buckets))
        )

    def create(self) -> Self:
        """Create an empty table if it does not exist, and return ``self``."""
        files.make_dirs(self.spark, self.path)
        return self

    def partition_name(self) -> Column:
        """Return a column expression for each row's partition name."""
        return F.coalesce(self.value.cast("string"), F.lit(NULL_PARTITION))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partitions that ``rows`` belong to, sorted."""
        return sorted(
            row[0] for row in rows.select(self.partition_name()).distinct().collect()
        )

    def partitions(self) -> list[str]:
        """List the existing partitions."""
        prefix = f"{self.column}="
        names = files.list_names(self.spark, self.path)
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def versions(self) -> dict[str, str]:
        """Map each existing partition to a fingerprint that changes on every write to it."""
        return {
            name: files.get_directory_fingerprint(self.spark, self._folder(name))
            for name in self.partitions()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions (default: all) without listing files in any others."""
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(self.path)
        selected = [
            name
            for name in self.partitions()
            if partitions is None or name in partitions
        ]
        if not selected:
            return create_local_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._folder, selected))

    def append(self, rows: DataFrame) -> None:
        self.recover()
        self._write(self._arranged(rows), "append")

    def overwrite(self, rows: DataFrame) -> None:
        self._write(self._arranged(rows), "overwrite", partitionOverwriteMode="static")

    def load(self, rows: DataFrame, source: DataFrame) -> None:
        """Overwrite the table with ``rows``, estimating partition sizes from ``source``.

        ``source`` should be a stored dataset with about as many rows per partition as ``rows``.
        Large partitions are written directly by the tasks that hold their rows, which avoids a
        full shuffle at the cost of more files. With many partitions those files would be too
        small, so this falls back to ``overwrite``.
        """
        row_counts = [
            count for _, count in source.groupBy(self.value).count().collect()
        ]
        if len(row_counts) <= _MAX_FILES_PER_TASK and self.is_large(
            sum(row_counts), len(row_counts)
        ):
            num_tasks = compute_task_count(
                self.spark, sum(row_counts), *_LOADED_ROWS_PER_TASK
            )
            output_df = self._placed(rows).coalesce(num_tasks)
            self._write(output_df, "overwrite", partitionOverwriteMode="static")
        else:
            self.overwrite(rows)

    def is_large(self, rows: int, num_partitions: int) -> bool:
        """Return whether partitions are too large to justify a shuffle to reduce the file count."""
        return 2 * rows > num_partitions * heavy_rows(self.spark)

    def replace(
        self,
        partitions: Collection[str],
        rows: DataFrame,
        grouped: DataFrame | None = None,
    ) -> None:
        """Overwrite ``partitions`` with ``rows``, which may be read from this same table.

        ``grouped`` holds additional rows read from single-partition files. They are already
        clustered by partition, so they are written without a shuffle.
        """
        if not partitions:
            return
        output_df = self._arranged(rows)
        if grouped is not None:
            output_df = output_df.union(self._placed(grouped))
        before = {
            name: files.get_directory_fingerprint(self.spark, self._folder(name))
            for name in partitions
        }
        marker_path = f"{self.path}/{_SWAPS_DIR}/{uuid.uuid4().hex}.json"
        files.write_record(
            self.spark,
            marker_path,
            {"before": before, "stale": self._staging_folders()},
        )
        self._write(output_df, "overwrite", partitionOverwriteMode="dynamic")
        for name, fingerprint in before.items():
            if fingerprint and fingerprint == files.get_directory_fingerprint(
                self.spark, self._folder(name)
            ):
                # Dynamic overwrite skips partitions that receive no rows, so truncate explicitly.
                self.read([]).write.parquet(self._folder(name), "overwrite")
        fs, hadoop_path = files.resolve_hadoop_path(self.spark, marker_path)
        fs.delete(hadoop_path, False)

    def recover(self) -> None:
        """Restore a partition left missing by an interrupted ``replace``.

        Only the table's writer may call this.
        """
        markers = files.list_names(self.spark, f"{self.path}/{_SWAPS_DIR}")
        for name in markers:
            if name.endswith(".json") and name + _RECOVERED_MARKER not in markers:
                marker_path = f"{self.path}/{_SWAPS_DIR}/{name}"
                self._finish_swap(**files.read_record(self.spark, marker_path))
                files.write_record(self.spark, marker_path + _RECOVERED_MARKER, True)

    def _finish_swap(self, before: dict[str, str], stale: list[str]) -> None:
        staging_dirs = [
            f"{self.path}/{name}"
            for name in self._staging_folders()
            if name not in stale
        ]
        for name, fingerprint in before.items():
            partition_dir = self._folder(name)
            if (
                files.get_directory_fingerprint(self.spark, partition_dir)
                == fingerprint
            ):
                continue
            for staged_path in (
                f"{staging_dir}/{self.column}={name}" for staging_dir in staging_dirs
            ):
                if files.exists(self.spark, staged_path):
                    staged_df = self.spark.read.schema(self.schema).parquet(staged_path)
                    staged_df.write.parquet(partition_dir, "overwrite")
            if not files.exists(self.spark, partition_dir):
                raise FileNotFoundError(
                    f"{partition_dir} was lost in a failed write; rebuild the table"
                )

    def _staging_folders(self) -> list[str]:
        names = files.list_names(self.spark, self.path)
        return [name for name in names if name.startswith(_SPARK_STAGING_PREFIX)]

    def _folder(self, partition: str) -> str:
        return f"{self.path}/{self.column}={partition}"

    def _placed(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.schema).withColumn(self.column, self.value)

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Rebalance so that small partitions get one file and large ones are split across tasks."""
        return self._placed(rows).hint("rebalance", self.column)

    def _write(self, rows: DataFrame, mode: str, **options: str) -> None:
        rows.write.options(**options).parquet(self.path, mode, partitionBy=self.column)
