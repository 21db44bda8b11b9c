"""Near-duplicate detection by a multi-index Hamming join of MinHash signatures.

Each signature is indexed under each of its chunks with every allowed set of mismatches masked, so
all pairs within the Hamming distance share a key (see ``MinHashConfig``). Candidate pairs are
verified on the full shingle sets. A large duplicate cluster is never expanded into all its pairs:

1. Documents with identical shingle sets are collapsed into one representative.
2. For each key, all documents are compared with the most central one, the hub. This connects
   almost all of a near-duplicate cluster in linear time.
3. For each key, documents not yet known to be connected are compared exhaustively. Hot keys are
   never skipped, so the recall guarantee of the index holds.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.batches import slice_batches_by_size
from skyledger.llm.minhash import MinHashConfig, to_symbol_matrix
from skyledger.llm.rows import join_by_id, deduplicate_by_id, repartition_if_small
from skyledger.llm.tiles import TileComparison, find_verified_edges
from skyledger.operators.components import connected_components
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize, stores_result

BLOCK_ROWS = 256

_SIGNATURE_SCHEMA = "doc_id long, n_shingles long, digest binary, signature binary"


@stores_result
def duplicate_groups(
    docs: DataFrame,
    resemblance: MinHashConfig = MinHashConfig(),
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return ``n_shingles``, ``component_id`` and ``kept`` per row of ``deduplicate_by_id(docs)``.

    ``component_id`` is the smallest ``doc_id`` in the connected component, and that document is
    kept; this also breaks ties between identical texts. A null, empty or wordless text has no
    shingles and matches nothing. Long texts are not truncated. Columns other than ``doc_id`` and
    ``text`` are ignored. Empty input produces empty output.

    A task compares about twice ``block_rows`` documents at a time, which does not affect results.
    """
    texts = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long"), F.col("text").cast("string")
    )
    signatures = materialize(
        repartition_if_small(texts).mapInArrow(
            partial(_compute_signatures, resemblance), _SIGNATURE_SCHEMA
        )
    )
    exact_groups = signatures.where("n_shingles > 0").groupBy(
        "digest", "n_shingles", "signature"
    )
    originals = materialize(
        exact_groups.agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("size"))
    )

    components = connected_components(
        _find_duplicate_edges(originals, texts, resemblance, block_rows)
    )
    min_ids = components.groupBy("component").agg(F.min("node").alias("least"))
    component_map = LookupTable.of(min_ids, ["component"]).join(components)
    component_map = component_map.select(F.col("node").alias("original"), "least")

    duplicated_digests = originals.where("size > 1").select(
        "digest", F.col("doc_id").alias("original")
    )
    mapped_docs = LookupTable(duplicated_digests, ["digest"]).join(
        signatures.drop("signature"), "left"
    )
    mapped_docs = mapped_docs.withColumn("original", F.coalesce("original", "doc_id"))
    component_id = F.coalesce("least", "original")
    return (
        LookupTable.of(component_map, ["original"])
        .join(mapped_docs, "left")
        .select(
            "doc_id",
            "n_shingles",
            component_id.alias("component_id"),
            (component_id == F.col("doc_id")).alias("kept"),
        )
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Filter ``deduplicate_by_id(docs)`` to rows ``duplicate_groups`` keeps, with all columns."""
    duplicate_ids = (
        duplicate_groups(docs, resemblance).where(~F.col("kept")).select("doc_id")
    )
    return join_by_id(deduplicate_by_id(docs), duplicate_ids, "left_anti")


@stores_result
def _find_duplicate_edges(
    originals: DataFrame, texts: DataFrame, resemblance: MinHashConfig, block_rows: int
) -> DataFrame:
    members = materialize(_find_colliding_keys(originals, resemblance))
    centrality = members.groupBy("doc_id").agg(F.sum("crowd").alias("centrality"))
    candidates = centrality.join(
        originals.select("doc_id", "n_shingles", "signature"), "doc_id"
    )
    candidates = LookupTable.of(candidates, ["doc_id"])
    members = members.drop("crowd")

    hub_comparison = TileComparison(resemblance, block_rows, exhaustive=False)
    hub_edges = find_verified_edges(
        hub_comparison, _build_hub_groups(members, candidates), candidates, texts
    )
    by_source = candidates.join(
        hub_edges.withColumnRenamed("target", "doc_id")
    ).groupBy("source")
    labels = by_source.agg(_most_central_id()).toDF("doc_id", "label")

    full_comparison = TileComparison(resemblance, block_rows, exhaustive=True)
    unresolved = _find_unresolved_members(members, LookupTable.of(labels, ["doc_id"]))
    return hub_edges.union(
        find_verified_edges(full_comparison, unresolved, candidates, texts)
    )


def _find_colliding_keys(originals: DataFrame, resemblance: MinHashConfig) -> DataFrame:
    """Return index entries whose ``key`` may be shared, with an approximate count in ``crowd``.

    Range partitioning by key and id co-locates equal keys but spreads a hot key over many tasks.
    """
    entries = originals.select("doc_id", "signature").mapInArrow(
        partial(_build_index_entries, resemblance), "key long, doc_id long"
    )
    sorted_entries = entries.repartitionByRange("key", "doc_id").sortWithinPartitions(
        "key"
    )
    return sorted_entries.mapInArrow(
        _drop_singleton_keys, "key long, doc_id long, crowd long"
    )


def _most_central_id() -> Column:
    """Select the id with the highest centrality; its hash breaks ties consistently across keys."""
    tie_breaker = F.pmod(F.xxhash64("doc_id"), F.lit(2**30)) / 2**30
    return F.max_by("doc_id", F.col("centrality") + tie_breaker)


def _build_hub_groups(members: DataFrame, candidates: LookupTable) -> DataFrame:
    """Group each hub with all documents under any of its keys, keyed by the hub's id."""
    hubs = candidates.join(members).groupBy("key").agg(_most_central_id().alias("hub"))
    hub_members = (
        LookupTable.of(hubs, ["key"])
        .join(members)
        .select(F.col("hub").alias("key"), "doc_id")
    )
    hub_members = materialize(hub_members.distinct())
    group_sizes = (
        hub_members.groupBy("key")
        .agg((F.count("*") - 1).alias("n_other"))
        .where("n_other > 0")
    )
    label_cols = {
        "label": F.col("doc_id"),
        "main": F.col("doc_id") == F.col("key"),
        "n_main": F.lit(1),
    }
    return (
        LookupTable.of(group_sizes, ["key"]).join(hub_members).withColumns(label_cols)
    )


def _find_unresolved_members(members: DataFrame, labels: LookupTable) -> DataFrame:
    """Return members of keys that may yield more edges; ``main`` flags the most frequent label."""
    labelled = labels.join(members, "left").withColumn(
        "label", F.coalesce("label", "doc_id")
    )
    key_stats = (
        labelled.groupBy("key", "label")
        .count()
        .groupBy("key")
        .agg(
            F.max_by("label", "count").alias("main_label"),
            F.max("count").alias("n_main"),
            (F.sum("count") - F.max("count")).alias("n_other"),
        )
    )
    # If a key has only two documents, one is the hub, so the pair has already been compared.
    key_stats = key_stats.where("n_other > 0 AND n_main + n_other > 2")
    is_main = F.col("label") == F.col("main_label")
    return LookupTable.of(key_stats, ["key"]).join(labelled).withColumn("main", is_main)


def _compute_signatures(
    resemblance: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "text"):
        shingle_sets = list(resemblance.shingle_sets(batch["text"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "signature": [
                    resemblance.signature(shingles) for shingles in shingle_sets
                ],
            }
        )


def _build_index_entries(
    resemblance: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_size(batches, "signature"):
        keys = resemblance.keys(to_symbol_matrix(batch["signature"].to_pylist()))
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), keys.shape[1])
        yield pa.record_batch({"key": keys.ravel(), "doc_id": doc_ids})


def _drop_singleton_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch["key"].to_numpy()
        run_lengths = np.diff(
            np.flatnonzero(np.diff(keys)) + 1, prepend=0, append=len(keys)
        )
        key_counts = np.repeat(run_lengths, run_lengths)
        # Keep the first and last runs, since they may continue in another batch or partition.
        keep_mask = key_counts > 1
        keep_mask[:1] = keep_mask[-1:] = True
        yield batch.append_column("crowd", pa.array(key_counts)).filter(
            pa.array(keep_mask)
        )
