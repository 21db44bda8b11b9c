"""Test license scanning against brute-force Dice coefficients. Copyright holders are fictional."""

import random
from itertools import pairwise

from skyledger.llm.license_templates import FULL_TEXTS, LicenseTemplate
from skyledger.llm.licenses import scan_licenses
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    apply_random_edits,
    make_document_df,
    make_document_rows,
    generate_words,
)


def test_size_pruning_preserves_all_matches(spark):
    rng = random.Random(3)
    template_words = {
        f"L{size}": generate_words(rng, size, syllables=1)
        for size in (3, 8, 12, 30, 100)
    }
    template_words["L30-variant"] = apply_random_edits(rng, template_words["L30"], 2)
    variants = [
        variant
        for words in template_words.values()
        for num_changes in range(0, len(words) // 2 + 2)
        for variant in (
            apply_random_edits(rng, words, num_changes // 3),
            words[num_changes:],
            words + generate_words(rng, num_changes),
        )
    ]

    def find_best_match(words):
        doc_bigrams = set(pairwise(words))
        template_bigrams = {
            name: set(pairwise(template))
            for name, template in sorted(template_words.items())
        }
        scores = {
            name: 2 * len(doc_bigrams & bigrams) / (len(doc_bigrams) + len(bigrams))
            for name, bigrams in template_bigrams.items()
        }
        name = max(scores, key=scores.get)
        return (name, scores[name]) if scores[name] >= 0.8 else (None, None)

    templates = [
        LicenseTemplate(name, " ".join(words)) for name, words in template_words.items()
    ]
    result_df = scan_licenses(
        make_document_df(
            spark, make_document_rows([" ".join(words) for words in variants])
        ),
        templates,
    )
    assert_same_rows(
        result_df.drop("matches"),
        [(doc_id, *find_best_match(words)) for doc_id, words in enumerate(variants)],
    )
    assert "Python" not in get_physical_plan(result_df)


def test_detects_licenses_in_full_texts_paragraphs_lines_and_sentences(spark):
    filler = " ".join(generate_words(random.Random(4), 400))
    commented_license = FULL_TEXTS["BSD-3-Clause"].upper().replace("\n", "\n * ")
    cases = [
        *[(text, []) for text in EDGE_CASE_TEXTS],
        (
            f"Copyright (c) 2020 Ann Aster\n{FULL_TEXTS['MIT']}",
            [("MIT", "paragraph", 1)],
        ),
        (commented_license, [("BSD-3-Clause", "text", 0)]),
        (f"{filler}\n{FULL_TEXTS['GPL-2.0']}\n{filler}", [("GPL-2.0", "paragraph", 1)]),
        (
            f"{EDGE_CASE_TEXTS[-1]}\nLicenced under CC BY-NC 4.0.",
            [("CC-BY-NC-4.0", "line", 1)],
        ),
        (
            f"{filler}. Released under the MIT License. Copyright 1999 Birch, all rights reserved",
            [("LicenseRef-Proprietary", "sentence", 2), ("MIT", "sentence", 1)],
        ),
        ("The dog slept under the table, its license long expired.", []),
    ]
    rows = sorted(
        scan_licenses(
            make_edge_case_df(spark, make_document_rows([text for text, _ in cases]))
        ).collect()
    )
    for row, (_, expected) in zip(rows, cases, strict=True):
        assert [
            (match.license, match.unit, match.number) for match in row.matches
        ] == expected
        assert (row.license, row.dice) == (
            (expected[0][0], 1.0) if expected else (None, None)
        )


def test_handles_empty_input_and_empty_template_list(spark):
    assert scan_licenses(make_document_df(spark, [])).isEmpty()
    assert_same_rows(
        scan_licenses(make_document_df(spark, make_document_rows(["a b"])), []),
        [(0, None, None, [])],
    )
