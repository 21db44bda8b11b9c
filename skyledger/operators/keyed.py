"""Top-N selection and joins by key. All key comparisons are null-safe."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, all_of


def top_n_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark applies the limit in each task before the shuffle, so a skewed key shuffles at most
    ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).where(F.col(rank_column) <= n)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key by ``order_by``."""
    return top_n_per_key(df, key, order_by, 1, "_place").drop("_place")


def get_latest_per_city(df: DataFrame) -> DataFrame:
    """Return the row with the latest ``observed_at`` for each city."""
    return first_per_key(df, ["city"], [F.desc("observed_at")])


def join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner or left (outer, semi, anti) join, keeping the left key columns."""
    aliases = {name: f"_other_{name}" for name in key}
    condition = all_of(
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def semi_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key exists in ``right``."""
    return join_on_key(left, right.select(*key), key, "left_semi")


def anti_join(left: DataFrame, right: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose key does not exist in ``right``."""
    return join_on_key(left, right.select(*key), key, "left_anti")
