"""Skew-tolerant window computations over keyed series.

A window partitioned by city sends all of a city's rows to one task. ``KeyedSeries`` first counts
the rows per key. Non-skewed keys use that plain window. Skewed keys are split into slices at
quantiles of the ordering column, each slice is its own window partition, and results that cross
a slice boundary are corrected using a few rows per slice. The boundaries only affect how the work
is distributed, never the results.
"""

import dataclasses
import math
import sys
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName
from skyledger.functions.times import epoch_micros
from skyledger.operators.keyed import first_per_key, join_on_key
from skyledger.operators.layout import find_skewed_keys, get_rows_per_slice
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import TIME

SLICE_COLUMN = "_slice"

# Once this limit is reached, slices grow in size rather than in number.
MAX_SLICES = 50_000
SAMPLES_PER_SLICE = 40

# Adds columns to a DataFrame, given a window that is partitioned but not yet ordered.
WindowTransform = Callable[[DataFrame, WindowSpec], DataFrame]


def _add(left: Column, right: Column) -> Column:
    return F.coalesce(left + right, left, right)


@dataclass(frozen=True, eq=False)
class RunningAggregate:
    """An aggregate over a row, its ties and all preceding rows (following rows if ``backwards``)."""

    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]
    value: ColumnOrName
    backwards: bool = False

    @classmethod
    def sum(cls, value: ColumnOrName, backwards: bool = False) -> Self:
        return cls(F.sum, _add, value, backwards)

    @classmethod
    def min(cls, value: ColumnOrName, backwards: bool = False) -> Self:
        return cls(F.min, F.least, value, backwards)

    @classmethod
    def max(cls, value: ColumnOrName, backwards: bool = False) -> Self:
        return cls(F.max, F.greatest, value, backwards)

    def ordered(self, window: WindowSpec, column: str) -> WindowSpec:
        """Order ``window`` by ``column`` in this aggregate's direction."""
        return window.orderBy(F.desc(column) if self.backwards else F.asc(column))


@dataclass(frozen=True, eq=False)
class KeyedSeries:
    """Rows that form one series per ``key``, ordered by the timestamp or numeric column ``along``.

    ``is_heavy`` matches the rows of skewed keys, and ``heavy_rows`` is their count at detection
    time. If any key is skewed, every row has a slice ID in ``SLICE_COLUMN``. Rows with the same
    ordering value always share a slice. ``in_crowd``, if set, matches the rows whose ordering value
    is too frequent to fit in one slice.
    """

    rows: DataFrame
    key: str
    along: str
    is_heavy: Column
    heavy_rows: int
    in_crowd: Column | None = None

    @classmethod
    def of(cls, df: DataFrame, key: str = "city", along: str = "observed_at") -> Self:
        """Detect the skewed keys in ``df`` and split them into slices.

        This eagerly scans the key column, so ``df`` should be materialized or cheap to compute.
        """
        skewed_counts = dict(find_skewed_keys(df, [key]).collect())
        non_null_keys = [value for value in skewed_counts if value is not None]
        is_skewed = F.col(key).isNotNull() & F.col(key).isin(non_null_keys)
        if None in skewed_counts:
            is_skewed |= F.col(key).isNull()
        return cls(df, key, along, is_skewed, sum(skewed_counts.values())).sliced_along(
            along
        )

    def sliced_along(self, along: str) -> Self:
        """Return the series ordered by ``along``, recomputing the slices of skewed keys."""
        if not self.is_sliced:
            return dataclasses.replace(self, along=along)
        is_timestamp = self.rows.schema[along].dataType == TIME
        numeric_value = epoch_micros(along) if is_timestamp else F.col(along)
        # The lowest slice is reserved for null ordering values and for all non-skewed keys.
        value = F.coalesce(
            F.when(self.is_heavy, numeric_value.cast("double")), F.lit(-math.inf)
        )
        input_df = self.rows.drop(SLICE_COLUMN).withColumn("_along", value)
        quantiles = self._slice_quantiles(input_df.where(self.is_heavy))
        boundaries = sorted(
            {-math.inf, -sys.float_info.max, *quantiles[1:-1], math.inf}
        )
        bucketed = Bucketizer(
            splits=boundaries, inputCol="_along", outputCol=SLICE_COLUMN
        ).transform(input_df)
        df = bucketed.withColumn(SLICE_COLUMN, F.col(SLICE_COLUMN).cast("int")).drop(
            "_along"
        )

        hot_values = sorted(
            {start for start, end in pairwise(quantiles) if start == end}
        )
        is_hot_value = self.is_heavy & value.isin(hot_values) if hot_values else None
        return dataclasses.replace(self, rows=df, along=along, in_crowd=is_hot_value)

    def _slice_quantiles(self, skewed_df: DataFrame) -> list[float]:
        """Estimate the boundaries of equal-sized slices from a sample."""
        num_slices = min(
            math.ceil(self.heavy_rows / get_rows_per_slice(skewed_df.sparkSession)),
            MAX_SLICES,
        )
        fraction = min(1.0, num_slices * SAMPLES_PER_SLICE / self.heavy_rows)
        sample = skewed_df.sample(fraction=fraction, seed=0)
        probabilities = [index / num_slices for index in range(num_slices + 1)]
        return sample.approxQuantile("_along", probabilities, 0.1 / num_slices)

    @property
    def is_sliced(self) -> bool:
        """Whether any key is skewed."""
        return self.heavy_rows > 0

    @property
    def slice_key(self) -> list[str]:
        """The partitioning columns that identify a group small enough for one task."""
        return [self.key, SLICE_COLUMN] if self.is_sliced else [self.key]

    def having(self, df: DataFrame) -> Self:
        """Reuse this slicing for a derived DataFrame, which must retain the ``slice_key`` columns."""
        return dataclasses.replace(self, rows=df)

    def where(self, condition: Column) -> Self:
        """Filter the series by ``condition``."""
        return self.having(self.rows.where(condition))

    def first_copies(
        self, order_by: Sequence[ColumnOrName], num_tasks: int | None = None
    ) -> Self:
        """Deduplicate on the key and ``along``, keeping the first row by ``order_by``.

        The result is partitioned and sorted as later windows require, so they share one shuffle.
        Heavily duplicated values would overload their slice, so they are deduplicated beforehand.
        The shuffle uses ``num_tasks`` partitions, or the session default if None.
        """
        dedup_key = [*self.slice_key, self.along]
        df = self.rows
        if self.in_crowd is not None:
            deduplicated = first_per_key(df.where(self.in_crowd), dedup_key, order_by)
            df = df.where(~self.in_crowd).union(deduplicated)
        repartition_args = (
            self.slice_key if num_tasks is None else [num_tasks, *self.slice_key]
        )
        return self.having(
            first_per_key(df.repartition(*repartition_args), dedup_key, order_by)
        )

    def with_neighbours(
        self, transform: WindowTransform, reach: int, within: Sequence[str] = ()
    ) -> Self:
        """Apply a transform whose windows span at most ``reach`` preceding or following rows.

        Each series is further partitioned by the ``within`` columns. Rows near a slice boundary are
        recomputed in a per-key window that contains only the first and last rows of each slice.
        """
        key_window = Window.partitionBy(self.key, *within)
        if not self.is_sliced:
            return self.having(transform(self.rows, key_window))
        slice_window = Window.partitionBy(*self.slice_key, *within)
        ordered = slice_window.orderBy(self.along)

        def is_near_boundary(distance: int) -> Column:
            lag = F.lag(SLICE_COLUMN, distance)
            lead = F.lead(SLICE_COLUMN, distance)
            return self.is_heavy & (
                lag.over(ordered).isNull() | lead.over(ordered).isNull()
            )

        per_slice = transform(
            self.rows.withColumn("_exposed", is_near_boundary(reach)), slice_window
        )
        flags = {
            "_exposed": is_near_boundary(reach),
            "_needed": is_near_boundary(2 * reach),
        }
        boundary_df = (
            self.rows.where(self.is_heavy)
            .withColumns(flags)
            .where("_needed")
            .drop("_needed")
        )
        recomputed = transform(boundary_df, key_window).where("_exposed")
        return self.having(
            per_slice.where(~F.col("_exposed")).unionByName(recomputed).drop("_exposed")
        )

    def with_running(
        self, aggs: Mapping[str, RunningAggregate], within: Sequence[str] = ()
    ) -> Self:
        """Add running aggregates, combining each slice's values with the totals of preceding slices."""
        group_key = [*self.slice_key, *within]
        slice_window = Window.partitionBy(*group_key)
        key_window = Window.partitionBy(self.key, *within)
        local_aggs = {}
        slice_aggs = []
        carry_over = {}
        combined = {}
        for name, agg in aggs.items():
            running_window = agg.ordered(slice_window, self.along)
            prior_slices = agg.ordered(key_window, SLICE_COLUMN).rowsBetween(
                Window.unboundedPreceding, -1
            )
            local_aggs[name] = agg.aggregate(agg.value).over(running_window)
            slice_aggs.append(agg.aggregate(agg.value).alias(name))
            carry_over[f"_carried_{name}"] = agg.aggregate(name).over(prior_slices)
            combined[name] = agg.combine(F.col(name), F.col(f"_carried_{name}"))

        df = self.rows.withColumns(local_aggs)
        if not self.is_sliced:
            return self.having(df)
        slice_totals = (
            self.rows.where(self.is_heavy).groupBy(*group_key).agg(*slice_aggs)
        )
        joined = LookupTable.of(
            slice_totals.withColumns(carry_over).drop(*aggs), group_key
        ).join(df, "left")
        return self.having(joined.withColumns(combined).drop(*carry_over))

    def with_totals(
        self, aggs: Mapping[str, Column], within: Sequence[str] = ()
    ) -> Self:
        """Add aggregates over all rows with the same key and ``within`` values.

        The totals of skewed keys are broadcast, so ``within`` must have very low cardinality.
        """
        slice_window = Window.partitionBy(*self.slice_key, *within)
        window_aggs = {name: agg.over(slice_window) for name, agg in aggs.items()}
        if not self.is_sliced:
            return self.having(self.rows.withColumns(window_aggs))
        skewed_df = self.rows.where(self.is_heavy)
        group_key = [self.key, *within]
        totals = skewed_df.groupBy(*group_key).agg(
            *(agg.alias(name) for name, agg in aggs.items())
        )
        joined = join_on_key(skewed_df, F.broadcast(totals), group_key, "inner")
        non_skewed_df = self.rows.where(~self.is_heavy).withColumns(window_aggs)
        return self.having(non_skewed_df.unionByName(joined))
