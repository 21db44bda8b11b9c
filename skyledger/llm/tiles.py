"""Compare documents that share a key in bounded-size tiles, without emitting candidate pairs.

The documents for each key are hashed into blocks, and a tile is a pair of blocks. Each tile is
processed in two passes. The first uses only signatures to find documents that have a candidate
match within the Hamming distance threshold. The second fetches the text of just those documents,
verifies the matches and returns a spanning forest of the similarity graph.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import slice_batches_by_size
from skyledger.llm.minhash import MinHashConfig, to_symbol_matrix
from skyledger.llm.rows import join_by_id
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize

_TILE_KEY = ("key", "left_block", "right_block")
_TILE_MEMBER_COLUMNS = (*_TILE_KEY, "block", "doc_id", "label")
_ROWS_PER_BATCH = 10_000
_SHINGLES_PER_MATMUL = 8192


class _TileMember(NamedTuple):
    key: int
    left_block: int
    right_block: int
    block: int
    doc_id: int
    label: int
    n_shingles: int
    signature: bytes
    shingles: np.ndarray | None = None


@dataclass(frozen=True)
class TileComparison:
    """Strategy for comparing documents that share a key.

    ``main`` documents are never compared with each other. Neither are documents with the same
    ``label``, which are already known to be connected. If ``exhaustive`` is set, the keys are the
    index keys and non-main documents are also compared with each other, each pair under its first
    shared key. Otherwise they are compared only with main documents.
    """

    resemblance: MinHashConfig
    block_rows: int
    exhaustive: bool

    def seats(self, members_df: DataFrame) -> DataFrame:
        """Return one row per member and tile containing its block. Main blocks are numbered last."""
        n_other_blocks = F.ceil(F.col("n_other") / self.block_rows)
        n_main_blocks = F.ceil(F.col("n_main") / self.block_rows)
        doc_hash = F.xxhash64("doc_id")
        main_block = n_other_blocks + F.pmod(doc_hash, n_main_blocks)
        block = F.when(F.col("main"), main_block).otherwise(
            F.pmod(doc_hash, n_other_blocks)
        )
        start = F.when(F.col("main") | F.lit(self.exhaustive), 0).otherwise(
            n_other_blocks
        )
        end = F.when(F.col("main"), n_other_blocks).otherwise(
            n_other_blocks + n_main_blocks
        )
        paired_block = F.explode(F.sequence(start, end - 1)).alias("facing")
        return members_df.select(
            "key", "doc_id", "label", block.alias("block"), paired_block
        ).withColumns(
            {
                "left_block": F.least("block", "facing"),
                "right_block": F.greatest("block", "facing"),
            }
        )

    def screen(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Yield the members that have a candidate match in their tile, based on signatures."""
        for tile in _iter_tiles(
            _TileMember(*row) for batch in batches for row in _iter_rows(batch)
        ):
            for index in np.union1d(*self._candidates(tile)):
                yield tile[index][: len(_TILE_MEMBER_COLUMNS)]

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """Verify candidates by the Jaccard similarity of their text and yield spanning edges."""
        for tile in _iter_tiles(self._with_shingles(batches)):
            left, right = self._candidates(tile)
            sizes = np.array([member.n_shingles for member in tile])
            intersection = _intersection_sizes(
                [member.shingles for member in tile], left, right
            )
            union = sizes[left] + sizes[right] - intersection
            is_similar = 100 * intersection >= self.resemblance.percent * union
            yield from _spanning_edges(tile, left[is_similar], right[is_similar])

    def _with_shingles(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[_TileMember]:
        for batch in slice_batches_by_size(batches, "text"):
            shingle_sets = self.resemblance.shingle_sets(batch["text"])
            for row, shingles in zip(
                _iter_rows(batch.select(_TILE_MEMBER_COLUMNS)),
                shingle_sets,
                strict=True,
            ):
                yield _TileMember(
                    *row, len(shingles), self.resemblance.signature(shingles), shingles
                )

    def _candidates(self, tile: list[_TileMember]) -> tuple[np.ndarray, np.ndarray]:
        """Return the pairs that pass the size and signature filters, as two index arrays."""
        key, left_block, right_block = tile[0][: len(_TILE_KEY)]
        blocks, labels, sizes = np.array(
            [(m.block, m.label, m.n_shingles) for m in tile]
        ).T
        left = np.flatnonzero(blocks == left_block)
        right = np.flatnonzero(blocks == right_block)
        left, right = np.repeat(left, len(right)), np.tile(right, len(left))
        pair_sizes = sizes[left], sizes[right]
        mask = 100 * np.minimum(*pair_sizes) >= self.resemblance.percent * np.maximum(
            *pair_sizes
        )
        mask &= labels[left] != labels[right]
        if left_block == right_block:
            mask &= left < right
        left, right = left[mask], right[mask]

        symbols = to_symbol_matrix([member.signature for member in tile])
        distance = (symbols[left] != symbols[right]).sum(axis=1, dtype=np.uint16)
        within_distance = distance <= self.resemblance.most_distance
        left = left[within_distance]
        right = right[within_distance]
        if self.exhaustive and len(left):
            keys = self.resemblance.keys(symbols)
            for earlier_keys in keys.T[keys[0] < key]:
                keys_differ = earlier_keys[left] != earlier_keys[right]
                left = left[keys_differ]
                right = right[keys_differ]
                if not len(left):
                    break
        return left, right


def find_verified_edges(
    comparison: TileComparison,
    members_df: DataFrame,
    signatures: LookupTable,
    texts_df: DataFrame,
) -> DataFrame:
    """Return verified ``source``-``target`` edges. A main document is always the ``target``.

    ``members_df`` must have ``key``, ``doc_id``, ``label`` and ``main``, plus ``n_main`` and
    ``n_other``, the number of main and non-main documents for the key.
    """
    tiles_df = signatures.join(comparison.seats(members_df)).select(
        *_TILE_MEMBER_COLUMNS, "n_shingles", "signature"
    )
    candidates_df = materialize(
        _map_tiles(tiles_df, comparison.screen, _TILE_MEMBER_COLUMNS)
    )
    with_text_df = join_by_id(texts_df, candidates_df).select(
        *_TILE_MEMBER_COLUMNS, "text"
    )
    return materialize(
        _map_tiles(with_text_df, comparison.confirm, ("source", "target"))
    )


def _map_tiles(
    tiles_df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]],
    columns: tuple,
) -> DataFrame:
    """Apply ``func`` to rows grouped by tile. It must yield tuples of longs matching ``columns``."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(func(batches), _ROWS_PER_BATCH):
            yield pa.record_batch(list(np.array(rows, np.int64).T), names=list(columns))

    sorted_df = tiles_df.repartition(*_TILE_KEY).sortWithinPartitions(*_TILE_KEY)
    return sorted_df.mapInArrow(
        map_batches, ", ".join(f"{name} long" for name in columns)
    )


def _iter_rows(batch: pa.RecordBatch) -> Iterator[tuple]:
    return zip(
        *(column.to_numpy(zero_copy_only=False).tolist() for column in batch.columns)
    )


def _iter_tiles(members: Iterable[_TileMember]) -> Iterator[list[_TileMember]]:
    return (
        list(tile)
        for _, tile in groupby(members, lambda member: member[: len(_TILE_KEY)])
    )


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of sets, using incidence matrix multiplication."""
    shingles = np.concatenate(sets)
    order = np.argsort(shingles)
    set_ids = np.repeat(
        np.arange(len(sets)), [len(shingle_set) for shingle_set in sets]
    )[order]
    _, frequencies = np.unique(shingles[order], return_counts=True)
    set_ids = set_ids[np.repeat(frequencies > 1, frequencies)]
    n_shared = np.count_nonzero(frequencies > 1)
    columns = np.repeat(np.arange(n_shared), frequencies[frequencies > 1])

    rows, left = np.unique(left, return_inverse=True)
    counts = np.zeros((len(rows), len(sets)), np.int64)
    for offset in range(0, n_shared, _SHINGLES_PER_MATMUL):
        start, end = columns.searchsorted([offset, offset + _SHINGLES_PER_MATMUL])
        incidence = np.zeros(
            (len(sets), min(_SHINGLES_PER_MATMUL, n_shared - offset)), np.float32
        )
        incidence[set_ids[start:end], columns[start:end] - offset] = 1
        counts += (incidence[rows] @ incidence.T).astype(np.int64)
    return counts[left, right]


def _spanning_edges(
    tile: list[_TileMember], left: np.ndarray, right: np.ndarray
) -> Iterator[tuple]:
    """Yield only the edges that merge two separate connected components."""
    labels = np.array([member.label for member in tile])
    for source, target in zip(left.tolist(), right.tolist(), strict=True):
        if labels[source] != labels[target]:
            labels[labels == labels[source]] = labels[target]
            yield tile[source].doc_id, tile[target].doc_id
