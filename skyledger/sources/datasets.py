"""A dataset directory of recorded tables, each stored as ``<name>.parquet``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from skyledger import schemas
from skyledger.sources.tables import ParquetTable
from skyledger.sources.topics import ParquetTopic


@dataclass(frozen=True)
class RecordedDataset:
    """Read access to the six tables that cover the pipeline from locations to raw observations."""

    spark: SparkSession
    folder: str

    def raw_table(self) -> ParquetTable:
        """Return the append-only table of all loaded readings, including duplicates."""
        return self._table("raw_observations", schemas.RAW)

    def response_table(self) -> ParquetTable:
        """Return the API response table, which has one row per weather service request."""
        return self._table("api_responses", schemas.RESPONSE)

    def topic(self) -> ParquetTopic:
        """Return the Parquet-backed topic of retained messages."""
        return ParquetTopic(
            self.spark, self._table("topic_messages", schemas.MESSAGE).path
        )

    def raw(self) -> DataFrame:
        """Read ``raw_table`` as a DataFrame."""
        return self.raw_table().read()

    def responses(self) -> DataFrame:
        """Read ``response_table`` as a DataFrame."""
        return self.response_table().read()

    def messages(self) -> DataFrame:
        """Read ``topic`` as a DataFrame."""
        return self.topic().read()

    def commits(self) -> DataFrame:
        """Read the log of consumer group offset commits."""
        return self._table("offset_commits", schemas.COMMIT).read()

    def locations(self) -> DataFrame:
        """Read the configured cities and their coordinates."""
        return self._table("locations", schemas.LOCATION).read()

    def service_answers(self) -> DataFrame:
        """Read the recorded weather service responses for each coordinate pair and attempt."""
        return self._table("service_answers", schemas.SERVICE_RESPONSE).read()

    def _table(self, name: str, schema: StructType) -> ParquetTable:
        return ParquetTable(self.spark, f"{self.folder}/{name}.parquet", schema)
