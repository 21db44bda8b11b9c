"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one. All but the last preserve their input columns,
including any extra ones. The first four drop rows with a null ``doc_id`` and deduplicate their
input on it. A null language or source forms its own group, texts are never truncated, ties are
broken by the smaller ``doc_id``, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import line_dedup, mixing, near_dedup, plans, quality
from skyledger.llm.words import has_word
from skyledger.sources.scratch import create_scratch_dir, scratch_scope


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null, empty, short and repetitive texts, and the outliers of each group."""
    return quality.filter_by_quality(docs)


def remove_similar_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicate lines, recompute ``n_chars``, and drop texts with no words."""
    deduped_df = line_dedup.remove_similar_lines(docs, report=None)
    return deduped_df.where(has_word("text")).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster.

    Uses five-word shingles and a similarity threshold of 0.8. Texts with no words are always kept.
    """
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Emit up to three copies of each document by source weight, dropping texts with no words."""
    return mixing.replicate_documents(docs, plans.weighted_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all rows, including duplicates, into sequences. Null counts as empty."""
    return plans.packing_manifest(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_similar_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each result to a scratch directory."""
    docs = plans.read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_dir(spark)
    for name, stage in STAGES:
        with scratch_scope():
            stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
