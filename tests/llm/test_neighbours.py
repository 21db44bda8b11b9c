"""Test approximate nearest neighbour search against brute-force search."""

import math

import numpy as np
import pytest

from skyledger.llm import neighbours
from skyledger.llm.hnsw import HnswGraph
from skyledger.llm.neighbours import HnswConfig, VectorIndex
from tests.comparison import assert_same_rows
from tests.llm.corpus import add_conflicting_columns


def make_embedding_df(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def generate_skewed_vectors(count, dimensions):
    """Generate unit vectors, a third of which form a tight cluster."""
    vectors = np.random.default_rng(0).normal(size=(count, dimensions))
    vectors[::3] = vectors[0] + 0.05 * vectors[::3]
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_sharded_search_has_high_recall(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_BLOCK", 100)
    vectors = generate_skewed_vectors(3000, 32)
    embeddings_df = make_embedding_df(
        spark, list(enumerate((vectors * np.arange(1, 3001)[:, None]).tolist()))
    )
    VectorIndex.build(embeddings_df, HnswConfig(shard_rows=1000), str(tmp_path))
    index = VectorIndex.load(spark, str(tmp_path))
    assert (index.shards, index.nodes.count()) == (3, 3000)

    results = sorted(
        index.search(embeddings_df.where("vec_id % 20 = 0"), 5, beam=64).collect()
    )
    similarities = vectors @ vectors.T - 9 * np.eye(len(vectors))
    assert [row[:2] for row in results] == [
        (query_id, rank) for query_id in range(0, 3000, 20) for rank in range(1, 6)
    ]
    expected_scores = [similarities[row.query_id, row.vec_id] for row in results]
    assert [row.score for row in results] == pytest.approx(expected_scores, abs=1e-12)
    recall = np.mean(
        [row.vec_id in np.argsort(-similarities[row.query_id])[:5] for row in results]
    )
    assert recall > 0.97
    assert index.recall(
        embeddings_df.where("vec_id % 20 = 0"), 5, beam=64
    ) == pytest.approx(recall)


def test_narrow_beam_search_on_large_graph_has_high_recall():
    vectors = generate_skewed_vectors(4200, 24).astype(np.float32)
    indexed_vectors = vectors[:4000]
    queries = vectors[4000:]
    original_graph = HnswGraph.build(indexed_vectors, degree=12, beam=64)
    restored_graph = HnswGraph.from_flat(indexed_vectors, 12, original_graph.flat()[1])
    assert [len(layer) for layer in restored_graph.layers] == [4000, 333, 27, 2]
    assert all(map(np.array_equal, restored_graph.layers, original_graph.layers))
    ground_truth = np.argsort(-queries @ indexed_vectors.T, axis=1)[:, :5]
    assert (
        restored_graph.search(queries, 48)[:, :5, None] == ground_truth[:, None]
    ).sum() > 0.95 * ground_truth.size


def test_handles_edge_case_vectors_ties_and_duplicate_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    valid_vectors = {
        0: [1.0, 0.0],
        1: [1e300, 1e300],
        2: [-1e-300, 0.0],
        3: [1.0, 0.0, 0.0],
    }
    tied_rows = [(vec_id, [3.0, 0.0]) for vec_id in range(150, 99, -1)]
    embeddings = [
        *valid_vectors.items(),
        *enumerate(invalid_vectors, 10),
        *tied_rows,
        tied_rows[-1],
        (None, [1.0, 0.0]),
    ]
    embeddings = make_embedding_df(spark, embeddings)
    index = VectorIndex.build(embeddings)
    queries_df = embeddings.where("vec_id = 0 OR vec_id BETWEEN 3 AND 20")
    expected_ties = [(0, rank, 99 + rank, 1.0) for rank in range(1, 52)]
    assert_same_rows(index.search(queries_df, 3), expected_ties[:3])
    expected_all = [*expected_ties, (0, 52, 1, math.sqrt(0.5)), (0, 53, 2, -1.0)]
    assert_same_rows(index.search(queries_df, 99), expected_all)


def test_empty_index_returns_no_rows(spark):
    empty_df = make_embedding_df(spark, [])
    assert (
        VectorIndex.build(empty_df)
        .search(make_embedding_df(spark, [(0, [1.0])]), 5)
        .isEmpty()
    )
