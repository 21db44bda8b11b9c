"""Pack document pieces into training sequences with best-two-fit bin packing.

A sequence is filled greedily with the longest pieces that fit. Its smallest piece is then replaced
by the two unpacked pieces that best fill the freed space, if that leaves less padding (Friesen and
Langston, "Analysis of a compound bin packing algorithm", 1991).

Pieces of equal length are interchangeable, so the algorithm only needs a histogram of lengths, and
each packing pattern is reused for as many sequences as the counts allow. The size of the plan
depends on the capacity, not on the corpus size. Spark counts the pieces, ranks them within each
length, and joins each rank to its placement. Packing is global, so there is no per-partition waste.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.rows import rank_within_group
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import LONG, build_schema
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import create_local_df

# Pieces of one length ranked in [first_rank, end_rank) are placed contiguously, ``each`` per sequence.
_PLACEMENT_SCHEMA = build_schema(
    length=LONG,
    first_rank=LONG,
    end_rank=LONG,
    each=LONG,
    first_sequence=LONG,
    first_offset=LONG,
)


def pack_sequences(pieces: DataFrame, capacity: int, seed: int = 0) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within that sequence.

    A piece has ``doc_id``, ``piece`` and a ``length`` from 1 to ``capacity``; any other length
    raises ``ValueError``. Pieces of equal length are placed in seeded random order. Every row is
    packed, including duplicates and rows with a null id. The two output columns overwrite any of
    the same name, and all others pass through. Empty input produces empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    random_key = F.xxhash64(F.lit(seed), "doc_id", "piece").alias("draw")
    length = F.col("length").cast("long")
    # Without a unique final sort key, a heavily duplicated piece would be sorted in a single task.
    tie_breaker = F.monotonically_increasing_id().alias("serial")
    keyed_pieces = materialize(
        pieces.select(length, random_key, tie_breaker, F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(keyed_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    placements = create_local_df(
        pieces.sparkSession,
        list(_generate_placements(length_counts, capacity)),
        _PLACEMENT_SCHEMA,
    )
    joined = LookupTable(placements, ["length"]).join(
        rank_within_group(keyed_pieces, ["length"], ["draw", "serial"])
    )
    relative_rank = F.col("rank") - F.col("first_rank")
    return joined.where(
        (relative_rank >= 0) & (F.col("rank") < F.col("end_rank"))
    ).select(
        "row.*",
        (
            F.col("first_sequence")
            + F.call_function("div", relative_rank, F.col("each"))
        ).alias("sequence_id"),
        (F.col("first_offset") + relative_rank % F.col("each") * F.col("length")).alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def best_two_fit(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[list[int], int]]:
    """Yield ``(piece lengths, sequence count)`` patterns that exactly cover ``length_counts``."""
    remaining = np.zeros(capacity + 1, np.int64)
    remaining[list(length_counts)] = list(length_counts.values())
    while remaining.any():
        pattern = _fill_sequence(remaining.copy(), capacity)
        pattern_counts = Counter(pattern)
        num_sequences = int(
            min(remaining[length] // count for length, count in pattern_counts.items())
        )
        for length, count in pattern_counts.items():
            remaining[length] -= count * num_sequences
        yield sorted(pattern, reverse=True), num_sequences


def _fill_sequence(remaining: np.ndarray, capacity: int) -> list[int]:
    """Choose the piece lengths for the next sequence, given the ``remaining`` count per length."""
    pattern, free_space = [], capacity
    while len(candidate_lengths := np.flatnonzero(remaining[: free_space + 1])):
        longest = int(candidate_lengths[-1])
        count = int(min(remaining[longest], free_space // longest))
        pattern += [longest] * count
        remaining[longest] -= count
        free_space -= longest * count
    if free_space and len(pattern) > 1:
        pair = _find_best_fit_pair(remaining, free_space + pattern[-1])
        if sum(pair) > pattern[-1]:
            pattern[-1:] = pair
    return pattern


def _find_best_fit_pair(remaining: np.ndarray, free_space: int) -> list[int]:
    """Return the pair of lengths that best fills ``free_space``, if any; most balanced on ties."""
    lengths = np.repeat(
        np.arange(free_space + 1), np.minimum(remaining[: free_space + 1], 2)
    )
    partner_idx = np.searchsorted(lengths, free_space - lengths, side="right") - 1
    shorter_idx = np.flatnonzero(partner_idx > np.arange(len(lengths)))[::-1]
    if not len(shorter_idx):
        return []
    best_idx = shorter_idx[
        np.argmax(lengths[shorter_idx] + lengths[partner_idx[shorter_idx]])
    ]
    return [int(lengths[partner_idx[best_idx]]), int(lengths[best_idx])]


def _generate_placements(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, num_sequences in best_two_fit(length_counts, capacity):
        offset = 0
        for length, run in groupby(pattern):
            count = len(list(run))
            yield length, next_rank[length], next_rank[
                length
            ] + count * num_sequences, count, sequence_id, offset
            next_rank[length] += count * num_sequences
            offset += count * length
        sequence_id += num_sequences
