"""Stratified sharding: each shard has the same source distribution as the whole corpus.

The rows of each source are randomly ordered and spaced evenly between 0 and 1. Sorting all rows by
that fraction interleaves the sources proportionally, so any contiguous range matches the overall
distribution, whether a whole shard or the first thousand rows a trainer reads from it. Only ids go
through the two sorts, which are range-partitioned and so split a large source over many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import join_by_id, deduplicate_by_id, rank_within_group
from skyledger.operators.ranking import add_global_row_number


def assign_shards(docs: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Add a ``shard`` and a contiguous ``slot`` within it to ``deduplicate_by_id(docs)``.

    Both are zero-based, and shard row counts differ by at most one. The result depends only on
    ``doc_id``, ``source`` and the seed, so null, empty, long and duplicate texts get no special
    handling. A null source forms its own stratum, and ties between sources are broken by the
    random order. The two output columns overwrite any of the same name. Empty input produces
    empty output.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    docs = deduplicate_by_id(docs)
    hashed_ids = docs.select(
        "doc_id", "source", F.xxhash64(F.lit(seed), "doc_id").alias("draw")
    )
    ranked = rank_within_group(hashed_ids, ["source"], ["draw", "doc_id"])
    fraction = ((F.col("rank") + 0.5) / F.col("group_rows")).alias("fraction")
    sort_keys = ranked.select(fraction, "draw", "doc_id")
    interleaved, total_rows = add_global_row_number(sort_keys, sort_keys.columns)

    shard = _integer_divide(F.col("position") * num_shards, max(total_rows, 1))
    shard_start = _integer_divide(shard * total_rows + (num_shards - 1), num_shards)
    slot = F.col("position") - shard_start
    assignments = interleaved.select(
        "doc_id", shard.cast("int").alias("shard"), slot.alias("slot")
    )
    return join_by_id(docs, assignments)


def write_shards(assigned: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard.

    Each shard is written by many tasks. Reading its files in name order gives rows in slot order.
    """
    assigned.orderBy("shard", "slot").write.partitionBy("shard").parquet(output_dir)


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
