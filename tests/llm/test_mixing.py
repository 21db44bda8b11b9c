"""Test source mixing against hand-computed targets and expected inclusion probabilities."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from skyledger.llm.mixing import compute_mixture, replicate_documents
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_df, make_document_df


def weights(spark, weight_by_source):
    return spark.createDataFrame(
        list(weight_by_source.items()), "source string, weight double"
    )


def test_redistributes_excess_from_capped_sources_and_meets_targets(
    spark, at_either_size
):
    rng = random.Random(5)
    source_sizes = {"tiny": 1_000, "small": 6_000, "large": 43_000, None: 20_000}
    texts = [
        (EDGE_CASE_TEXTS[-1], "unweighted"),
        *((text, "wordless") for text in EDGE_CASE_TEXTS[:3]),
    ]
    for source, remaining_words in source_sizes.items():
        while remaining_words:
            size = min(remaining_words, int(rng.lognormvariate(4, 1)) + 1)
            texts.append(("w " * size, source))
            remaining_words -= size
    docs_df = make_edge_case_df(
        spark,
        [(doc_id, text, None, source) for doc_id, (text, source) in enumerate(texts)],
    )
    weights_df = weights(
        spark, {"tiny": 5.0, "small": 2.0, "large": 1.0, None: 2.0, "wordless": 9.0}
    )
    mixture_df = compute_mixture(
        docs_df,
        weights_df,
        priority=F.when(F.col("doc_id") % 3 > 0, F.col("doc_id") % 2),
    )
    rows = mixture_df.collect()

    # Capping "tiny" and "small" at 3x their size leaves 79,000 of 100,000 words to split 1:2.
    targets = {
        "tiny": 3_000,
        "small": 18_000,
        "large": 79_000 / 3,
        None: 79_000 * 2 / 3,
    }
    assert sorted(row.doc_id for row in rows) == list(range(len(texts)))
    for row in rows:
        assert row.target == pytest.approx(targets.get(row.source, 0))
        assert abs(row.copies - row.target / max(row.source_size, 1)) < 1
        assert row.taken == row.copies * row.size
    for source, target in targets.items():
        sampled_words = sum(row.taken for row in rows if row.source == source)
        assert sampled_words == pytest.approx(target, rel=0.01)

    replicated_df = replicate_documents(docs_df, mixture_df)
    assert replicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in replicated_df.collect()) == Counter(
        {r.doc_id: r.copies for r in rows}
    )


def test_sample_has_fixed_size_and_unequal_inclusion_probabilities(spark):
    docs_df = make_document_df(
        spark, [(doc_id, "three equal words", "en", "web") for doc_id in range(6000)]
    )
    mixture_kwargs = {
        "weights": weights(spark, {"web": 1.0}),
        "share": 1.4,
        "priority": F.col("doc_id") % 3 / 2,
    }
    mixture_df = compute_mixture(docs_df, **mixture_kwargs)
    mixture_pdf = mixture_df.toPandas()
    assert mixture_pdf.copies.sum() == 8400
    by_priority = mixture_pdf.groupby(mixture_pdf.doc_id % 3)
    assert list(by_priority.inclusion.mean()) == pytest.approx([0.2, 0.4, 0.6])
    assert list(by_priority.copies.mean()) == pytest.approx([1.2, 1.4, 1.6], abs=0.03)
    assert_same_rows(
        compute_mixture(docs_df.repartition(3), **mixture_kwargs), mixture_df
    )


def test_empty_input_returns_no_rows(spark):
    assert compute_mixture(make_document_df(spark, []), weights(spark, {})).isEmpty()
