"""Deduplication, join and ranking helpers shared by the corpus operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.operators.lookup import LookupTable
from skyledger.operators.ranking import add_global_row_number

_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def deduplicate_by_id(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Return one row per non-null id, for operators whose results are keyed by id.

    Among rows that share an id, the one whose JSON representation sorts first is kept. If the ids
    are already unique, only the id column is read and shuffled.
    """
    non_null_df = df.where(F.col(id_col).isNotNull())
    if non_null_df.agg(F.count(id_col) == F.count_distinct(id_col)).first()[0]:
        return non_null_df
    struct_df = non_null_df.select(
        F.col(id_col).alias("id"), F.struct("*").alias("row")
    )
    return (
        struct_df.groupBy("id")
        .agg(F.min_by("row", F.to_json("row")).alias("row"))
        .select("row.*")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition across all cores if ``df`` is too small to give most cores an input split."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        df.repartition(num_cores)
        if 2 * size_bytes < num_cores * _MIN_SPLIT_BYTES
        else df
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with one or more underscores so it collides with no column of ``df``."""
    existing_cols = {column.lower() for column in df.columns}
    while (name := f"_{name}") in existing_cols:
        pass
    return name


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized DataFrame if its measured size is small enough."""
    return (
        F.broadcast(materialized_df)
        if LookupTable(materialized_df, []).is_small
        else materialized_df
    )


def join_by_id(
    df: DataFrame,
    materialized_df: DataFrame,
    how: str = "inner",
    id_col: str = "doc_id",
) -> DataFrame:
    """Join ``materialized_df`` to ``df`` on an id column that is not skewed on either side.

    Its columns overwrite those of the same name in ``df``. It is broadcast if its measured size is
    small, which avoids shuffling the text in ``df``; otherwise both sides are shuffled by id.
    """
    right_id_col = unique_column_name(df, "other_id")
    right_df = broadcast_if_small(materialized_df)
    left_df = df.drop(*(name for name in materialized_df.columns if name != id_col))
    joined = left_df.join(
        right_df.withColumnRenamed(id_col, right_id_col),
        F.col(id_col) == F.col(right_id_col),
        how,
    )
    return joined.drop(right_id_col)


def rank_within_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add each row's zero-based ``rank`` within its group, and the group size as ``group_rows``.

    Unlike a window function, this spreads a group of any size over many tasks. Reads ``df`` twice.
    """
    numbered, _ = add_global_row_number(df, [*group_cols, *order_cols])
    group_stats = numbered.groupBy(*group_cols).agg(
        F.min("position").alias("_first"), F.count("*").alias("group_rows")
    )
    rank = (F.col("position") - F.col("_first")).alias("rank")
    return (
        LookupTable.of(group_stats, group_cols)
        .join(numbered)
        .select(*df.columns, rank, "group_rows")
    )
