"""Loader state that persists between runs."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from skyledger.schemas import COMMIT, REJECTED_MESSAGE, REJECTED_RESPONSE
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.tables import ParquetTable


class LoaderState:
    """The checkpoints, offset commits and quarantine tables of one deployment, under ``state_dir``.

    Quarantine tables store each rejected row unchanged, along with its rejection reason. As with
    the raw table, writes are at-least-once, so replaying a batch appends duplicates.
    """

    def __init__(self, spark: SparkSession, state_dir: str) -> None:
        self.folder = state_dir

        def create_table(name: str, schema: StructType) -> ParquetTable:
            return ParquetTable(spark, f"{state_dir}/{name}", schema).create()

        self.rejected_responses = create_table("rejected_responses", REJECTED_RESPONSE)
        self.rejected_messages = PartitionedTable.by_day(
            spark, f"{state_dir}/rejected_messages", REJECTED_MESSAGE, "published_at"
        ).create()
        self.commits = create_table("commits", COMMIT)

    def position(self, stream_name: str) -> str:
        """Return the checkpoint location for the given stream."""
        return f"{self.folder}/positions/{stream_name}"
