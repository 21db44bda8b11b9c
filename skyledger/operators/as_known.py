"""Point-in-time rolling means, using only the data available when each reading arrived.

A reading's known predecessors are the two latest readings that were observed before it and arrived
no later than it. They can be any number of rows back, which a window frame cannot express, so
sorted slices are searched with vectorized operations, many cities at a time. Most readings are
resolved from adjacent rows, and the rest in a logarithmic number of steps.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.functions.columns import is_distinct_from
from skyledger.functions.measures import mean_ignoring_nulls, round_measure
from skyledger.functions.times import epoch_micros
from skyledger.operators.cleaning import (
    ROLLING_LOOKBACK_ROWS,
    add_rolling_mean,
    readings,
)
from skyledger.operators.series import SLICE_COLUMN
from skyledger.schemas import READING_KEY, build_schema
from skyledger.sources.scratch import materialize

# Readings with a null ingestion time are treated as always available.
_MIN_ARRIVAL_TIME = -(2**63)


def point_in_time_rolling_mean(raw_df: DataFrame) -> DataFrame:
    """Return each reading's rolling mean as of its arrival, alongside the final rolling mean."""
    series = readings(raw_df).with_neighbours(add_rolling_mean, ROLLING_LOOKBACK_ROWS)
    readings_df = series.rows.select(
        *series.slice_key,
        "observed_at",
        "ingested_at",
        "temp_rolling_avg_c",
        F.coalesce(epoch_micros("ingested_at"), F.lit(_MIN_ARRIVAL_TIME)).alias(
            "arrival"
        ),
        F.struct("observed_at", "temperature_c").alias("item"),
    )
    matched_df = _with_known_predecessors(
        readings_df, series.slice_key, F.asc("observed_at")
    )
    if series.is_sliced:
        matched_df = materialize(matched_df)
        is_unresolved = series.is_heavy & F.col("second").isNull()
        resolved_df = _search_earlier_slices(
            matched_df.where(series.is_heavy), matched_df.where(is_unresolved)
        )
        matched_df = matched_df.where(~is_unresolved).unionByName(resolved_df)

    window_values = (
        F.col(f"{name}.temperature_c") for name in ("second", "first", "item")
    )
    return matched_df.select(
        *READING_KEY,
        "ingested_at",
        round_measure(mean_ignoring_nulls(*window_values)).alias("known_avg_c"),
        F.col("temp_rolling_avg_c").alias("final_avg_c"),
    ).withColumn("differs", is_distinct_from("known_avg_c", "final_avg_c"))


def find_two_previous_not_greater(
    values: np.ndarray, group_starts: np.ndarray
) -> list[pa.Array]:
    """For each element, find the two nearest preceding indices with a smaller or equal value.

    The search for element ``i`` goes back no further than ``group_starts[i]``.
    """
    # Sparse table: ``minima[level][k]`` is the minimum of the 2**level values starting at index k.
    minima = [values]
    search_ends = np.arange(len(values))
    while 2 ** len(minima) <= (search_ends - group_starts).max(initial=0):
        half = 2 ** (len(minima) - 1)
        minima.append(np.minimum(minima[-1][:-half], minima[-1][half:]))

    matches = []
    for _ in range(2):
        pending = np.flatnonzero(
            (search_ends > group_starts) & (values[search_ends - 1] > values)
        )
        for level in reversed(range(len(minima))):
            in_bounds = pending[
                search_ends[pending] - 2**level >= group_starts[pending]
            ]
            search_ends[
                in_bounds[
                    minima[level][search_ends[in_bounds] - 2**level] > values[in_bounds]
                ]
            ] -= (2**level)
        matches.append(pa.array(search_ends - 1, mask=search_ends <= group_starts))
        search_ends = np.maximum(search_ends - 1, group_starts)
    return matches


def _with_known_predecessors(
    df: DataFrame, partition_by: Sequence[str], order_by: Column
) -> DataFrame:
    """Add ``first`` and ``second``: the ``item`` of each row's known predecessors in its group."""

    def find_predecessors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_group(batches):
            group_starts = np.arange(len(table)) - table["place"].to_numpy()
            matches = find_two_previous_not_greater(
                table["arrival"].to_numpy(), group_starts
            )
            for name, indices in zip(("first", "second"), matches, strict=True):
                table = table.append_column(name, table["item"].take(indices))
            yield from table.drop_columns("place").combine_chunks().to_batches()

    item_type = df.schema["item"].dataType
    row_index = (
        F.row_number().over(Window.partitionBy(*partition_by).orderBy(order_by)) - 1
    )
    sorted_df = df.withColumn("place", row_index).sortWithinPartitions(
        *partition_by, order_by
    )
    return sorted_df.mapInArrow(
        find_predecessors, build_schema(df.schema, first=item_type, second=item_type)
    )


def _rebatch_by_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rebatch rows so that tables split only at group boundaries, where ``place`` resets to 0."""
    buffered = []
    for batch in batches:
        if (last_group_start := len(batch) - 1 - batch["place"][-1].as_py()) >= 0:
            yield pa.Table.from_batches([*buffered, batch.slice(0, last_group_start)])
            buffered = []
            batch = batch.slice(last_group_start)
        buffered.append(batch)
    if buffered:
        yield pa.Table.from_batches(buffered)


def _search_earlier_slices(df: DataFrame, unresolved_df: DataFrame) -> DataFrame:
    """Resolve the rows that have fewer than two known predecessors in their own slice."""
    pairs_df = materialize(_candidate_slice_pairs(df))
    sources_df = df.withColumn("source", F.col(SLICE_COLUMN)).join(
        pairs_df, ["city", "source"]
    )
    probes_df = unresolved_df.withColumn("target", F.col(SLICE_COLUMN)).join(
        pairs_df, ["city", "target"]
    )
    combined_df = sources_df.unionByName(probes_df).drop("first", "second")
    pair_key = ["city", "source", "target"]
    searched_df = _with_known_predecessors(combined_df, pair_key, F.asc("observed_at"))
    matches_df = searched_df.where(F.col(SLICE_COLUMN) == F.col("target")).select(
        *unresolved_df.columns
    )

    group_columns = [
        name for name in unresolved_df.columns if name not in ("first", "second")
    ]
    candidates = F.array_union(F.collect_set("first"), F.collect_set("second"))
    ranked_df = (
        matches_df.union(unresolved_df)
        .groupBy(*group_columns)
        .agg(F.sort_array(candidates, False).alias("all"))
    )
    return ranked_df.select(
        *group_columns, F.get("all", 0).alias("first"), F.get("all", 1).alias("second")
    )


def _candidate_slice_pairs(df: DataFrame) -> DataFrame:
    """Return the slice pairs where ``source`` may contain a known predecessor for ``target``.

    A pair can be pruned if two slices between them have a minimum arrival time no later than that
    of both. So in every remaining pair, one slice is among the other's two nearest slices whose
    minimum arrival time is no later than its own. This is the same predecessor search, run on
    slices in both directions, and it produces at most four pairs per slice.
    """
    slices_df = df.groupBy("city", F.col(SLICE_COLUMN).alias("item")).agg(
        F.min("arrival").alias("arrival")
    )
    backward_df = _with_known_predecessors(slices_df, ["city"], F.asc("item"))
    forward_df = _with_known_predecessors(slices_df, ["city"], F.desc("item"))
    other_slice = F.explode(F.array_compact(F.array("first", "second")))
    pairs_df = backward_df.union(forward_df).withColumn("other", other_slice)
    pair_columns = F.least("item", "other").alias("source"), F.greatest(
        "item", "other"
    ).alias("target")
    return pairs_df.select("city", *pair_columns).distinct()
