"""Exact global row numbering without a single-partition window.

All sort orders are ascending with nulls last, and positions are zero-based.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.layout import heavy_rows
from skyledger.schemas import INT, LONG, STRING, build_schema
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.tables import create_local_df


def add_global_row_number(
    rows: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the rows with their ``position`` by ``order_by``, and the total row count.

    Range partitioning balances the rows even if the leading column is skewed, and each task numbers
    its own partition. The result is materialized because a second sort would pick different
    boundaries. Only one summary row per partition is collected to compute the partition offsets.
    """
    local_ids = {
        "_block": F.spark_partition_id(),
        "_id": F.monotonically_increasing_id(),
    }
    sorted_df = materialize(
        rows.orderBy(*map(F.asc_nulls_last, order_by)).withColumns(local_ids)
    )
    partition_stats = (
        sorted_df.groupBy("_block").agg(F.min("_id"), F.count("*")).collect()
    )

    offsets, count = [], 0
    for partition_id, first_id, size in sorted(partition_stats):
        offsets.append((partition_id, count - first_id))
        count += size
    offsets_df = create_local_df(
        rows.sparkSession, offsets, build_schema(_block=INT, _shift=LONG)
    )
    joined = sorted_df.join(F.broadcast(offsets_df), "_block")
    position = (F.col("_id") + F.col("_shift")).alias("position")
    return joined.select(position, *rows.columns), count


class RankIndex:
    """Looks up the row at a position, for callers that need a split point rather than a full ranking.

    ``bucket`` must be non-decreasing in the sort order and have low cardinality, such as calendar
    hours. The bucket counts identify the bucket containing a position, and only that bucket is
    sorted. ``rows`` is scanned several times and should be materialized.
    """

    def __init__(
        self, rows: DataFrame, order_by: Sequence[str], bucket: Column
    ) -> None:
        self.rows = rows
        self._order = order_by
        self._bucket = bucket
        # Skip min/max for string columns, where Spark would sort all rows to compute them.
        bound_funcs = (
            () if rows.schema[order_by[0]].dataType == STRING else (F.min, F.max)
        )
        bounds = (func(order_by[0]).cast("string") for func in bound_funcs)
        bucket_stats = rows.groupBy(bucket).agg(F.count("*"), *bounds).collect()
        self._sizes = sorted(bucket_stats, key=lambda row: (row[0] is None, row[0]))
        self._found: dict[int, dict[str, Column]] = {}
        self.count = sum(size for _, size, *_ in bucket_stats)

    def values_at(self, position: int) -> dict[str, Column]:
        """Return the sort column values of the row at ``position``, as literals."""
        if position not in self._found:
            self._found[position] = self._look_up(position)
        return self._found[position]

    def is_before(self, position: int) -> Column:
        """Return whether a row sorts before the row at ``position``. The result is never null."""
        if not 0 < position < self.count:
            return F.lit(position > 0)
        precedes = F.lit(False)
        for name, value in reversed(self.values_at(position).items()):
            is_less = F.col(name).isNotNull() & (value.isNull() | (F.col(name) < value))
            precedes = is_less | (F.col(name).eqNullSafe(value) & precedes)
        return precedes

    def _look_up(self, position: int) -> dict[str, Column]:
        for bucket, size, *bounds in self._sizes:
            if position < size:
                bucket_df = self.rows.where(
                    self._in_span(bounds) & self._bucket.eqNullSafe(bucket)
                )
                return _get_literals_at_position(
                    bucket_df.select(*self._order), size, position
                )
            position -= size
        raise IndexError("position is past the last row")

    def _in_span(self, bounds: Sequence[str | None]) -> Column:
        """Build a range filter on the leading column, to avoid computing the bucket for most rows."""
        if not bounds:
            return F.lit(True)
        leading_field = self.rows.schema[self._order[0]]
        literals = (F.lit(bound).cast(leading_field.dataType) for bound in bounds)
        return (
            F.col(leading_field.name).between(*literals)
            | F.col(leading_field.name).isNull()
        )


@scratch_scope()
def _get_literals_at_position(
    rows: DataFrame, size: int, position: int
) -> dict[str, Column]:
    if size <= heavy_rows(rows.sparkSession):
        target_df = (
            rows.orderBy(*map(F.asc_nulls_last, rows.columns)).offset(position).limit(1)
        )
    else:
        target_df = add_global_row_number(rows, rows.columns)[0].where(
            F.col("position") == position
        )
    # Collect as strings so that TIMESTAMP_NTZ values pass through Python without time zone conversion.
    values = target_df.select(
        *(F.col(name).cast("string") for name in rows.columns)
    ).first()
    return {
        field.name: F.lit(values[field.name]).cast(field.dataType)
        for field in rows.schema
    }
