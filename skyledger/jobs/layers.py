"""Catalog setup for the raw and cleaned layers."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.schemas import CLEANED, RAW
from skyledger.sources.tables import CatalogTable


@dataclass(frozen=True)
class LayerTables:
    """The raw and cleaned tables. The cleaned table is created on first write."""

    raw: CatalogTable
    cleaned: CatalogTable


def set_up_layers(
    spark: SparkSession,
    raw_namespace: str = "raw",
    cleaned_namespace: str = "cleaned",
    location: str | None = None,
    raw_schema: StructType = RAW,
) -> LayerTables:
    """Idempotently create both namespaces and the raw table.

    New namespaces are stored under ``location`` if given, or in the catalog's default location.
    """
    for namespace in (raw_namespace, cleaned_namespace):
        statement = "CREATE SCHEMA IF NOT EXISTS IDENTIFIER(:name)"
        args = {"name": namespace}
        if location:
            statement += " LOCATION :folder"
            args["folder"] = f"{location}/{namespace}"
        spark.sql(statement, args=args)
    raw = CatalogTable(spark, f"{raw_namespace}.observations", raw_schema)
    raw.create()
    return LayerTables(
        raw, CatalogTable(spark, f"{cleaned_namespace}.observations", CLEANED)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, position, type, row count and null count."""
    column_stats = [
        F.struct(
            F.lit(field.name.lower()).alias("column_name"),
            F.lit(position).alias("position"),
            F.lit(field.dataType.simpleString()).alias("column_type"),
            F.count("*").alias("row_count"),
            F.count_if(F.col(field.name).isNull()).alias("null_count"),
        )
        for position, field in enumerate(df.schema, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
