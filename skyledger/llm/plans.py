"""Predefined pipelines that run the corpus operators over a directory of tables.

The directory holds ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html) and ``embeddings`` (vec_id, embedding), each as ``<name>.parquet``. Nothing is written to it.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    licenses,
    line_dedup,
    mixing,
    near_dedup,
    packing,
    quality,
    sharding,
    tokens,
    url_filter,
)
from skyledger.llm.minhash import MinHashConfig
from skyledger.llm.neighbours import VectorIndex
from skyledger.llm.rows import repartition_if_small
from skyledger.llm.url_filter import ALLOW, BLOCK, UrlRule
from skyledger.llm.warc import WebArchive
from skyledger.operators.ranking import add_global_row_number
from skyledger.sources.scratch import create_scratch_dir

QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)
NUM_SHARDS = 8
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"
SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove each document's lines that match an earlier line at a similarity threshold of 0.8."""
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    deduplicated = line_dedup.remove_similar_lines(docs)
    return deduplicated.select(
        "doc_id", "text", F.size("removed").alias("n_removed"), "removed"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest other embeddings for each one whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    queries = vectors.where(F.col("vec_id") % QUERY_STRIDE == 0)
    return VectorIndex.build(vectors).search(queries, NUM_NEIGHBOURS)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL with ``URL_RULES``. URLs that match no rule are allowed."""
    classified = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), URL_RULES
    )
    return classified.select("page_id", "host", "path", "rule", "verdict")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences declared in each document and their positions."""
    return licenses.scan_licenses(read_table(spark, data_dir, "documents"))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's position in eight shards, with its stored size and text checksum.

    ``law`` names the balancing strategy, here equal row counts. Adding a shard moves rows between
    the existing shards, so ``grown_shard`` is always null.
    """
    assigned = sharding.assign_shards(
        read_table(spark, data_dir, "documents"), NUM_SHARDS
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return assigned.select(
        "doc_id",
        (F.octet_length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words ``weighted_mix`` samples from each document."""
    return weighted_mix(read_table(spark, data_dir, "documents"))


def weighted_mix(docs: DataFrame) -> DataFrame:
    """Build a corpus-sized mixture, assigning ``SOURCE_WEIGHTS`` round-robin by source name.

    No document appears more than three times, and sampling favours a high type-token ratio.
    """
    sources, _ = add_global_row_number(docs.select("source").distinct(), ["source"])
    weight_idx = (F.col("position") % len(SOURCE_WEIGHTS)).cast("int")
    weights = sources.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_idx].alias("weight")
    )
    return mixing.compute_mixture(docs, weights, priority=mixing.type_token_ratio())


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, quality filter result and outlier signals."""
    evaluated = quality.evaluate_quality(
        repartition_if_small(read_table(spark, data_dir, "documents"))
    )
    stat_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    outliers = F.array_join("outliers", ",").alias("outliers")
    return evaluated.select("doc_id", *stat_cols, "base_failed", "kept", outliers)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``packing_manifest`` for all documents."""
    return packing_manifest(read_table(spark, data_dir, "documents"))


def packing_manifest(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each piece's position in 2,048-token sequences, with a checksum instead of its ids.

    ``tokenizer_dir`` holds ``TOKENIZER_FILE`` and defaults to ``$TOKENIZER_DIR``.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_documents(
        docs, tokenizer_path, SEQUENCE_LENGTH, EOS_TOKEN_ID
    )
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents by two-word shingles at a similarity threshold of 0.8."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.duplicate_groups(docs, MinHashConfig(shingle_words=2))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through WARC. Revisit records report the payload they refer to."""
    archive = WebArchive.write(
        read_table(spark, data_dir, "pages"), create_scratch_dir(spark)
    )
    return archive.read().select(
        "page_id",
        F.coalesce(F.octet_length("payload"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha2("payload", 256), "payload_digest").alias("payload_digest"),
        "record_type",
        "refers_to",
    )
