"""Merge-on-read tables whose upsert cost is proportional to the size of the change."""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.keyed import first_per_key, anti_join
from skyledger.operators.sieve import BloomFilter
from skyledger.schemas import BOOLEAN, INT, build_schema
from skyledger.sources import files
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import Table, conform_to_schema, create_local_df

_UPDATES_DIR = "_updates"
_COMPACTIONS_DIR = "_folds"
_COMMIT_FILE = "_committed.json"


@dataclass(frozen=True)
class MergeOnReadTable:
    """A partitioned base table with one row per ``key``, plus updates awaiting compaction.

    In every batch, a few late-arriving readings touch most daily partitions, so rewriting the
    affected partitions would amount to rewriting the table. Instead, upserts are written as delta
    files and merged at read time. Every ``fold_every`` upserts, or when ``fold`` is called, pending
    updates are compacted into the base partitions, where plain Parquet readers can see them too.
    Every job runs a compaction when it finishes.

    The key must determine the partition, and key comparison is null-safe. If a ``journal`` is set,
    each upsert's keys are appended to it before the commit, so a key that is not in the journal
    has never changed.
    """

    base: PartitionedTable
    key: Sequence[str]
    fold_every: int = 24
    journal: Table | None = None
    _written: list[str] = field(
        default_factory=list, init=False, repr=False, compare=False
    )

    def read(
        self,
        partitions: Collection[str] | None = None,
        key_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the given partitions (default: all) with pending updates applied.

        ``key_filter`` selects rows by key. It runs first, so only matching rows are shuffled.
        """
        base_df = key_filter(self.base.read(partitions))
        pending_versions = self._pending()
        if not pending_versions:
            return base_df
        updates_df = self._updates(pending_versions)
        if partitions is not None:
            updates_df = updates_df.where(
                self.base.partition_name().isin(list(partitions))
            )
        latest_df = key_filter(updates_df)
        if len(pending_versions) > 1:
            latest_df = first_per_key(
                latest_df, self.key, [F.desc("_update"), F.desc("_keep")]
            )
        upserts_df = latest_df.where("_keep").select(*base_df.columns)
        return anti_join(base_df, updates_df, self.key).union(upserts_df)

    def keys_seen(self, partitions: Collection[str]) -> DataFrame:
        """Return keys in ``partitions`` and all pending updates, duplicates and deletes included."""
        updates_df = self._updates(self._pending())
        return (
            self.base.read(partitions)
            .select(*self.key)
            .union(updates_df.select(*self.key))
        )

    def pending_partitions(self) -> list[str]:
        """Return the partitions that have uncompacted updates."""
        pending_versions = self._pending()
        return (
            self.base.partitions_of(self._updates(pending_versions))
            if pending_versions
            else []
        )

    def is_new(self) -> bool:
        """Return whether nothing has been written to the table yet."""
        return not self._pending() and not self.base.partitions()

    def upsert(self, df: DataFrame, deletions: DataFrame | None = None) -> None:
        """Atomically delete the keys in ``deletions`` and upsert ``df`` (one row per key)."""
        changes_df = conform_to_schema(df, self.base.schema).withColumn(
            "_keep", F.lit(True)
        )
        if deletions is not None:
            tombstones_df = deletions.select(*self.key).withColumn(
                "_keep", F.lit(False)
            )
            changes_df = changes_df.unionByName(tombstones_df, allowMissingColumns=True)
        pending_versions = self._pending()
        update_dir = self._folder(pending_versions.stop)
        changes_df.withColumn("_update", F.lit(pending_versions.stop)).write.parquet(
            update_dir, "overwrite"
        )
        if self.journal is not None:
            written_df = self._updates(
                range(pending_versions.stop, pending_versions.stop + 1)
            )
            self.journal.append(written_df.select(*self.key))
        files.write_record(self.base.spark, f"{update_dir}/{_COMMIT_FILE}", True)
        self._written.append(update_dir)
        if len(pending_versions) + 1 >= self.fold_every:
            self.fold()

    def fold(self) -> list[str]:
        """Compact pending updates into the base table and return the rewritten partitions.

        Applying an update is idempotent, so a failure before the compaction is recorded is safe.
        Afterwards, the delta files written by this instance are deleted. For large partitions, a
        Bloom filter limits the shuffle to rows that may have an update.
        """
        pending_versions = self._pending()
        if not pending_versions:
            return []
        self.base.recover()
        partitions = self.pending_partitions()
        base_df = self.base.read(partitions)
        if self.base.is_large(base_df.count(), len(partitions)):
            bloom_filter = BloomFilter(
                self._updates(pending_versions),
                self.key,
                self.base.value,
                len(partitions),
            )
            self.base.replace(
                partitions,
                self.read(partitions, bloom_filter.passed),
                bloom_filter.held_back(base_df),
            )
        else:
            self.base.replace(partitions, self.read(partitions))
        files.write_record(
            self.base.spark,
            f"{self.base.path}/{_COMPACTIONS_DIR}/{pending_versions[-1]}",
            partitions,
        )
        while self._written:
            fs, hadoop_path = files.resolve_hadoop_path(
                self.base.spark, self._written.pop()
            )
            fs.delete(hadoop_path, True)
        return partitions

    def _folder(self, version: int) -> str:
        return f"{self.base.path}/{_UPDATES_DIR}/{version}"

    def _pending(self) -> range:
        """Return the update versions committed since the last compaction."""
        spark = self.base.spark
        start = end = (
            max(
                files.list_numeric_names(spark, f"{self.base.path}/{_COMPACTIONS_DIR}"),
                default=0,
            )
            + 1
        )
        while files.exists(spark, f"{self._folder(end)}/{_COMMIT_FILE}"):
            end += 1
        return range(start, end)

    def _updates(self, versions: range) -> DataFrame:
        schema = build_schema(self.base.schema, _keep=BOOLEAN, _update=INT)
        if not versions:
            return create_local_df(self.base.spark, [], schema)
        return self.base.spark.read.schema(schema).parquet(*map(self._folder, versions))
