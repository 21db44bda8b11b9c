"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Rows are hash-partitioned by id into shards of bounded size, so a dense cluster of similar vectors
is spread over all shards. Queries run against every shard in blocks, and the per-shard top-k
results are merged.
"""

import math
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.hnsw import NO_NODE, SEARCH_BATCH_SIZE, HnswGraph
from skyledger.llm.rows import deduplicate_by_id
from skyledger.operators.keyed import top_n_per_key
from skyledger.sources import files
from skyledger.sources.scratch import create_scratch_dir

DEFAULT_BEAM_WIDTH = 256
QUERIES_PER_BLOCK = 32_768

_GRAPH_KEY = ("shard", "dimensions")
_NODE_SCHEMA = "shard int, dimensions int, vec_id long, vector array<double>, node int, neighbours array<int>"
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
# The graph ranks in single precision, so over-fetch candidates and rerank them by exact score.
_RERANK_FACTOR = 4


@dataclass(frozen=True)
class HnswConfig:
    """Index build parameters: rows per shard, edges per new node and construction beam width."""

    shard_rows: int = 16_384
    degree: int = 16
    build_beam: int = 96
    seed: int = 0

    def __post_init__(self) -> None:
        if self.shard_rows < 1 or not 2 <= self.degree <= self.build_beam:
            raise ValueError(f"no graph can have {self}")


@dataclass(frozen=True)
class VectorIndex:
    """A persisted index over rows of ``vec_id`` and ``embedding``.

    ``nodes`` has one row per vector with a flat ``neighbours`` array. Vectors with the same
    direction share a node, whose first row holds the adjacency list.

    Indexed rows and queries both go through ``deduplicate_by_id``. Vectors that are null, empty or
    zero, or that have a null or non-finite component, are skipped. Only vectors of the same
    dimension are compared. Other columns are ignored. An empty index or query set gives no results.
    """

    nodes: DataFrame
    shards: int
    shape: HnswConfig

    @classmethod
    def build(
        cls,
        rows: DataFrame,
        shape: HnswConfig = HnswConfig(),
        folder: str | None = None,
    ) -> Self:
        """Build the index and write it to a new ``folder``, or to scratch space by default."""
        spark = rows.sparkSession
        folder = folder or create_scratch_dir(spark)
        vectors = _filter_valid_vectors(rows)
        num_shards = max(1, math.ceil(rows.count() / shape.shard_rows))
        shard_groups = vectors.withColumn("shard", _hash_bucket(num_shards)).groupBy(
            *_GRAPH_KEY
        )
        nodes = shard_groups.applyInArrow(
            lambda shard: _build_shard(shard, shape), _NODE_SCHEMA
        )
        nodes.write.parquet(f"{folder}/nodes")
        files.write_record(
            spark,
            f"{folder}/index.json",
            {"shards": num_shards, "shape": asdict(shape)},
        )
        return cls.load(spark, folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        """Load the index that ``build`` wrote to ``folder``."""
        metadata = files.read_record(spark, f"{folder}/index.json")
        nodes = spark.read.schema(_NODE_SCHEMA).parquet(f"{folder}/nodes")
        return cls(nodes, metadata["shards"], HnswConfig(**metadata["shape"]))

    def search(
        self, queries: DataFrame, k: int, beam: int | None = DEFAULT_BEAM_WIDTH
    ) -> DataFrame:
        """Return the ``k`` nearest neighbours found per ``query_id``, excluding its own id.

        ``rank`` starts at 1 and ties go to the smaller ``vec_id``. ``score`` is the cosine
        similarity of the original vectors in double precision. A wider ``beam`` improves recall,
        and ``beam=None`` runs a brute-force search.
        """
        degree, beam = self.shape.degree, beam and max(beam, k + 1)
        num_blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))
        query_blocks = _filter_valid_vectors(queries).withColumn(
            "block", _hash_bucket(num_blocks)
        )
        query_blocks = query_blocks.withColumn(
            "shard", _explode_buckets(self.shards)
        ).groupBy(*_GRAPH_KEY, "block")
        index_shards = self.nodes.withColumn(
            "block", _explode_buckets(num_blocks)
        ).groupBy(*_GRAPH_KEY, "block")
        shard_results = index_shards.cogroup(query_blocks).applyInArrow(
            lambda shard, query_block: _search_shard(
                shard, query_block, degree, k, beam
            ),
            "query_id long, vec_id long, score double",
        )
        top_k = top_n_per_key(
            shard_results, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int, beam: int = DEFAULT_BEAM_WIDTH
    ) -> float | None:
        """Return recall@k against brute-force search, or None if there are no true neighbours."""
        approximate = self.search(queries, k, beam).select("query_id", "vec_id", "rank")
        ground_truth = self.search(queries, k, beam=None).select("query_id", "vec_id")
        joined = ground_truth.join(approximate, ["query_id", "vec_id"], "left")
        return joined.agg(F.try_divide(F.count("rank"), F.count("*"))).first()[0]


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    vectors = deduplicate_by_id(rows, "vec_id").select(
        F.col("vec_id").cast("long"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = F.forall("vector", lambda component: F.abs(component) < math.inf)
    is_nonzero = F.exists("vector", lambda component: component != 0)
    return vectors.where(is_finite & is_nonzero).withColumn(
        "dimensions", F.size("vector")
    )


def _hash_bucket(parts: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")


def _explode_buckets(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def _build_shard(shard: pa.Table, shape: HnswConfig) -> pa.Table:
    shard = shard.sort_by("vec_id")
    unique_vectors, inverse_idx = np.unique(
        _to_unit_vectors(_to_scaled_matrix(shard)), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(shape.seed).permutation(len(unique_vectors))
    offsets, neighbours = HnswGraph.build(
        unique_vectors[permutation], shape.degree, shape.build_beam
    ).flat()

    node_ids = np.argsort(permutation)[inverse_idx].astype(np.int32)
    row_order = np.argsort(node_ids, kind="stable")
    row_offsets = np.append(np.int32(0), offsets[node_ids[row_order] + 1])
    node_table = shard.take(row_order).append_column(
        "node", pa.array(node_ids[row_order])
    )
    return node_table.append_column(
        "neighbours", pa.ListArray.from_arrays(row_offsets, neighbours)
    )


def _search_shard(
    shard: pa.Table, query_block: pa.Table, degree: int, k: int, beam: int | None
) -> pa.Table:
    if not len(shard) or not len(query_block):
        return _RESULT_SCHEMA.empty_table()
    shard = shard.sort_by([("node", "ascending"), ("vec_id", "ascending")])
    vec_ids = shard["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(shard)
    _, first_rows, node_sizes = np.unique(
        shard["node"].to_numpy(), return_index=True, return_counts=True
    )
    neighbours = shard["neighbours"].combine_chunks().flatten().to_numpy()
    graph = HnswGraph.from_flat(
        _to_unit_vectors(vectors[first_rows]), degree, neighbours
    )

    results = []
    for start in range(0, len(query_block), SEARCH_BATCH_SIZE):
        batch = query_block.slice(start, SEARCH_BATCH_SIZE)
        query_ids = batch["vec_id"].to_numpy()
        queries = _to_scaled_matrix(batch)
        unit_queries = _to_unit_vectors(queries)
        ranked = (
            graph.search(unit_queries, beam)
            if beam
            else np.argsort(-unit_queries @ graph.vectors.T)
        )
        candidates = ranked[:, : _RERANK_FACTOR * (k + 1)]
        # Rows that share a node tie on score, so only the smallest ids can reach the top k.
        row_mask = np.where(candidates == NO_NODE, 0, node_sizes[candidates])[
            :, :, None
        ] > np.arange(k + 1)
        query_idx, candidate_idx, row_offset = np.nonzero(row_mask)
        row_idx = first_rows[candidates[query_idx, candidate_idx]] + row_offset
        not_self = vec_ids[row_idx] != query_ids[query_idx]
        query_idx = query_idx[not_self]
        row_idx = row_idx[not_self]

        scores = _cosine_similarities(queries[query_idx], vectors[row_idx])
        order = np.lexsort((vec_ids[row_idx], -scores, query_idx))
        top_k = order[np.arange(len(order)) - query_idx.searchsorted(query_idx) < k]
        results.append(
            pa.table(
                [query_ids[query_idx[top_k]], vec_ids[row_idx[top_k]], scores[top_k]],
                _RESULT_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Stack the vectors, scaling each by a power of two so its norm cannot over- or underflow."""
    vectors = (
        rows["vector"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    norm_products = np.linalg.norm(left, axis=1) * np.linalg.norm(right, axis=1)
    return (left * right).sum(axis=1) / norm_products
