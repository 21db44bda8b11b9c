"""Test text statistics against a pure-Python reference, and per-group outlier thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from skyledger.llm import quantiles
from skyledger.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    compute_text_stats,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    make_document_df,
    make_document_rows,
    generate_words,
    split,
)


def expected_quality_counts(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        base_failed,
    )


def test_counts_and_base_rules_match_reference(spark):
    rng = random.Random(6)
    fragments = ["a", "b", "cd", "é", "#", "<>", " ", " ", " ", "\n", "\t", "\r"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(200)]
    unique_words = [f"w{i}" for i in range(50)]
    boundary_cases = [
        unique_words,
        unique_words[:49],
        unique_words[:45] + unique_words[:15],
        unique_words[:44] + unique_words[:15],
    ]
    docs_df = make_edge_case_df(
        spark,
        make_document_rows([*EDGE_CASE_TEXTS, *texts, *map(" ".join, boundary_cases)]),
    )
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    evaluated_df = evaluate_quality(docs_df)
    expected = [
        (row.doc_id, *expected_quality_counts(row.text)) for row in docs_df.collect()
    ]
    assert_same_rows(evaluated_df.select("doc_id", *columns), expected)
    assert evaluated_df.where("base_failed AND kept").isEmpty()
    assert not re.search(
        "Exchange|Python", get_physical_plan(compute_text_stats(docs_df))
    )


def test_outlier_thresholds_adapt_to_each_group(spark, at_either_size):
    rng = random.Random(7)
    text_generators = {
        "plain": lambda: " ".join(generate_words(rng, 100)),
        "compounds": lambda: " ".join(generate_words(rng, 100, syllables=7)),
        "symbols": lambda: " && ".join(generate_words(rng, 100, syllables=4)),
        "shouted": lambda: " ".join(generate_words(rng, 100)).upper(),
    }
    inliers = [
        ("plain", "en", "web"),
        ("compounds", "de", "web"),
        ("symbols", None, None),
    ] * 40
    inliers += [("plain", "en", "tiny"), ("shouted", "unheard-of", "web")]
    outliers = [(style, "en", "web") for style in ("compounds", "symbols", "shouted")]
    outliers += [("plain", "de", "web"), ("shouted", "en", "tiny")]
    docs_df = make_edge_case_df(
        spark,
        [
            (doc_id, text_generators[style](), *group)
            for doc_id, (style, *group) in enumerate(outliers + inliers)
        ],
    )
    filtered_df = filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(
        range(5, 5 + len(inliers))
    )


def test_merged_sketches_estimate_overall_quantiles(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 3000), np.zeros(1000))
    values_df = spark.createDataFrame(
        [(0, i % 7, float(v)) for i, v in enumerate(values)],
        "k int, part int, v double",
    )
    merged_df = quantiles.merge(
        quantiles.build_sketch(values_df, ["k", "part"], "v"), ["k"]
    )
    assert_same_rows(merged_df, quantiles.build_sketch(values_df, ["k"], "v"))
    probabilities = {"low": 0.1, "median": 0.5, "high": 0.99}
    exact_quantiles = np.quantile(
        values, list(probabilities.values()), method="inverted_cdf"
    )
    estimates = quantiles.estimate_quantiles(merged_df, ["k"], probabilities).first()
    assert estimates[1:] == pytest.approx(
        (4000, *exact_quantiles), rel=quantiles.RELATIVE_ERROR
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(make_document_df(spark, [])).isEmpty()
