"""Tables with an explicit schema, backed by Parquet directories or the session catalog."""

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger.sources import files

BATCH_BYTES_SETTING = "spark.skyledger.batchBytes"
DEFAULT_BATCH_BYTES = 1024**3


class RowCountMismatch(RuntimeError):
    """Raised when the row count after a write differs from the expected count."""


class Table(ABC):
    """The interface that jobs use to read and write a table."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all rows."""

    @abstractmethod
    def append(self, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Columns not in its schema are dropped."""

    @abstractmethod
    def overwrite(self, rows: DataFrame) -> None:
        """Replace all rows."""

    def count(self) -> int:
        """Return the row count, which Parquet metadata provides without a full scan."""
        return self.read().count()


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from driver-side rows without requiring Python workers."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    if not records:
        return create_local_df(spark, [[None] * len(schema)], schema).limit(0)
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select exactly the columns of ``schema``, matching its order, name casing and types."""
    cast_exprs = [
        f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
    ]
    return df.selectExpr(*cast_exprs)


@dataclass(frozen=True)
class ParquetTable(Table):
    """A table backed by a directory of Parquet files or a single file."""

    spark: SparkSession
    path: str
    schema: StructType

    def exists(self) -> bool:
        """Return whether the table exists."""
        return files.exists(self.spark, self.path)

    def create(self) -> Self:
        """Create an empty table if it does not exist, and return ``self``."""
        files.make_dirs(self.spark, self.path)
        return self

    def read(self) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(self.path)
        return (
            self.spark.read.schema(self.schema)
            .parquet(self.path)
            .select(*self.schema.names)
        )

    def stream(self, options: Mapping[str, str] | None = None) -> DataFrame:
        """Stream existing and newly added files in micro-batches of bounded size."""
        if not self.exists():
            raise FileNotFoundError(self.path)
        path, options = self.path, dict(options or {})
        if "maxFilesPerTrigger" not in options:
            batch_bytes = self.spark.conf.get(
                BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)
            )
            options.setdefault("maxBytesPerTrigger", batch_bytes)
        if files.is_file(self.spark, path):
            # The file source requires a directory or a glob, so use a glob matching just this file.
            parent_dir, separator, file_name = path.rpartition("/")
            path = f"{parent_dir}{separator}{{{file_name}}}"
        return (
            self.spark.readStream.schema(self.schema).options(**options).parquet(path)
        )

    def append(self, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.parquet(self.path, "append")

    def overwrite(self, rows: DataFrame) -> None:
        conform_to_schema(rows, self.schema).write.parquet(self.path, "overwrite")


@dataclass(frozen=True)
class CatalogTable(Table):
    """A Parquet table in the session catalog, named ``namespace.table``."""

    spark: SparkSession
    name: str
    schema: StructType

    def create(self) -> None:
        """Create the table if it does not exist."""
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({self.schema.toDDL()}) USING parquet",
            args={"name": self.name},
        )

    def read(self) -> DataFrame:
        # Streaming queries write via their own sessions, leaving this session's file listing stale.
        self.spark.catalog.refreshTable(self.name)
        return self.spark.table(self.name)

    def append(self, rows: DataFrame) -> None:
        self.create()
        conform_to_schema(rows, self.schema).write.insertInto(self.name)

    def overwrite(self, rows: DataFrame) -> None:
        self.create()
        conform_to_schema(rows, self.schema).write.insertInto(self.name, overwrite=True)
