"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re

import pytest
from pyspark.sql import functions as F

from skyledger.llm import line_dedup
from skyledger.llm.line_dedup import LineSimilarity, remove_similar_lines
from skyledger.sources.scratch import materialize
from tests.comparison import get_physical_plan
from tests.execution import executed_plans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    apply_random_edits,
    make_document_df,
    make_document_rows,
    generate_words,
    split,
)
from tests.settings import treated_as_huge


def corpus():
    rng = random.Random(1)
    lines = []
    for size, copies in [
        (1, 3),
        (4, 10),
        (5, 10),
        (9, 30),
        (20, 1100),
        (70, 30),
        (400, 10),
    ]:
        base_words = generate_words(rng, size)
        lines += [
            apply_random_edits(rng, base_words, rng.randrange(size // 6 + 2))
            for _ in range(copies)
        ]
    for _ in range(40):
        lines.append(apply_random_edits(rng, lines[-1][:30], 2))
    lines += [generate_words(rng, rng.randrange(12), syllables=1) for _ in range(300)]
    rng.shuffle(lines)
    texts = [
        "\n".join(map(" ".join, lines[start : start + 7]))
        for start in range(0, len(lines), 7)
    ]
    return [
        *EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[-1] + " tail",
        "a b c d\nd c b a e\n\na b c\n",
        *texts,
    ]


def assert_line_dedup_matches_reference(spark, similarity):
    texts = corpus()
    word_sets = {
        (doc_id, line_number): set(split(line))
        for doc_id, text in enumerate(texts)
        for line_number, line in enumerate((text or "").split("\n"))
        if split(line)
    }

    def is_similar(left, right):
        overlap = len(word_sets[left] & word_sets[right])
        return 100 * overlap >= similarity.percent * (
            len(word_sets[left]) + len(word_sets[right]) - overlap
        )

    duplicate_keys = {
        key
        for key in word_sets
        if any(
            other_key < key and is_similar(key, other_key) for other_key in word_sets
        )
    }
    docs_df = make_edge_case_df(spark, make_document_rows(texts))
    result_df = remove_similar_lines(docs_df, similarity)
    assert result_df.columns == docs_df.columns
    rows = sorted(result_df.collect())
    assert [row.doc_id for row in rows] == list(range(len(texts)))
    for row, text in zip(rows, texts, strict=True):
        lines = enumerate((text or "").split("\n"))
        expected_lines = [
            line
            for line_number, line in lines
            if (row.doc_id, line_number) not in duplicate_keys
        ]
        assert row.text == (text and "\n".join(expected_lines))
        assert row["_removed"] == row["line"] == "extra"
        for line_number, *match_key in row.removed:
            assert tuple(match_key) < (row.doc_id, line_number)
            assert is_similar(tuple(match_key), (row.doc_id, line_number))
    assert sum(len(row.removed) for row in rows) == len(duplicate_keys) < len(word_sets)


def test_removes_exactly_the_lines_with_an_earlier_match(spark):
    with executed_plans(spark) as plans:
        assert_line_dedup_matches_reference(spark, LineSimilarity())
    assert not re.search(
        "EvalPython|InArrow|InPandas|Cartesian|NestedLoop", "".join(plans)
    )


def test_coarse_rarity_order_and_salted_joins_preserve_all_matches(spark):
    with treated_as_huge(spark):
        assert_line_dedup_matches_reference(
            spark, LineSimilarity(percent=65, rarity_bits=6)
        )


def test_prefix_join_reuses_one_shuffle_for_both_sides(spark):
    hashed_df = materialize(
        line_dedup._hash_lines(
            make_document_df(spark, make_document_rows(["a b\na b"]))
        )
    )
    line_sets_df = line_dedup._build_line_sets(hashed_df, LineSimilarity(rarity_bits=4))
    assert " AS levels" not in get_physical_plan(line_sets_df)
    with executed_plans(spark) as plans:
        postings_df = line_dedup._prune_postings(
            line_dedup._build_postings(materialize(line_sets_df)), 80
        )
    assert postings_df.count() == 2
    assert any("ReusedExchange" in plan for plan in plans)


def test_words_with_colliding_hashes_count_as_distinct(spark):
    docs_df = spark.range(300_000).selectExpr("id AS doc_id", "concat('w', id) AS text")
    by_hash = line_dedup._hash_lines(docs_df).groupBy("hashes")
    id_bounds_df = by_hash.agg(
        F.min("doc_id").alias("one"), F.max("doc_id").alias("two")
    )
    _, word_a, word_b = (
        f"w{value}" for value in id_bounds_df.where("one < two").first()
    )
    texts = [
        word_a,
        word_b,
        f"{word_a} {word_b} a b",
        f"{word_a} {word_b} a b c",
        f"b a {word_b} {word_a}",
    ]
    matches_df = line_dedup.later_matches(
        make_document_df(spark, make_document_rows(texts)),
        LineSimilarity(rarity_bits=4),
    )
    assert sorted((row.doc_id, row.match_doc_id) for row in matches_df.collect()) == [
        (3, 2),
        (4, 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_similar_lines(
        make_document_df(spark, []), LineSimilarity(rarity_bits=4)
    ).isEmpty()


def test_rejects_invalid_threshold():
    with pytest.raises(ValueError, match="percent"):
        LineSimilarity(percent=0)
