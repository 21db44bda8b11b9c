"""Empty tables and topics for a plan to write to."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.partitioned import PartitionedTable
from skyledger.sources.scratch import create_scratch_dir
from skyledger.sources.state import LoaderState
from skyledger.sources.tables import ParquetTable
from skyledger.sources.topics import ParquetTopic
from skyledger.sources.updatable import MergeOnReadTable


class Workspace:
    """The topic, tables and loader state of a deployment, in a new scratch directory."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = create_scratch_dir(spark)
        self.topic = ParquetTopic(spark, self.path("topic")).create()
        self.raw = self.table("raw", schemas.RAW_WITH_LINEAGE).create()
        self.cleaned = self.table("cleaned", schemas.CLEANED)
        self.state = LoaderState(spark, self.path("state"))

    def path(self, name: str) -> str:
        """Return the path of ``name`` inside the workspace."""
        return f"{self.folder}/{name}"

    def table(self, name: str, schema: StructType) -> ParquetTable:
        """Return an unpartitioned Parquet table inside the workspace."""
        return ParquetTable(self.spark, self.path(name), schema)

    def day_table(
        self, name: str, schema: StructType, time_column: str = "observed_at"
    ) -> PartitionedTable:
        """Return a table inside the workspace that is partitioned by day."""
        return PartitionedTable.by_day(
            self.spark, self.path(f"{name}_by_day"), schema, time_column
        )

    def reading_table(
        self,
        name: str,
        schema: StructType,
        df: DataFrame,
        source_df: DataFrame | None = None,
    ) -> MergeOnReadTable:
        """Create a merge-on-read table keyed by reading and populate it with ``df``.

        Unless ``df`` is materialized, pass the stored ``source_df`` it derives from for row counts.
        """
        base_table = self.day_table(name, schema)
        base_table.load(df, df if source_df is None else source_df)
        key_schema = StructType([schema[column] for column in schemas.READING_KEY])
        journal = self.table(f"{name}_journal", key_schema).create()
        return MergeOnReadTable(base_table, schemas.READING_KEY, journal=journal)
