"""Test near-duplicate grouping against a brute-force all-pairs comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm.minhash import MinHashConfig, to_symbol_matrix
from skyledger.llm.near_dedup import drop_near_duplicates, duplicate_groups
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    apply_random_edits,
    make_document_df,
    make_document_rows,
    generate_words,
    split,
)


def shingles(text, width):
    words = split(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def expected_groups(texts, width):
    shingle_sets = [shingles(text, width) for text in texts]
    group_ids = np.arange(len(texts))
    for left, right in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= 80 * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            ids_to_merge = group_ids[[left, right]]
            group_ids[group_ids == ids_to_merge.max()] = ids_to_merge.min()
    return [
        (doc_id, len(shingle_sets[doc_id]), group_id, doc_id == group_id)
        for doc_id, group_id in enumerate(group_ids.tolist())
    ]


def corpus():
    """Generate texts with several near-duplicate patterns.

    Includes a dense cluster, a loose cluster whose original is omitted, a chain of
    successive edits, and texts that share a passage.
    """
    rng = random.Random(2)
    dense_base, loose_base, passage, chain = (
        generate_words(rng, size) for size in (200, 100, 60, 120)
    )
    texts = [apply_random_edits(rng, dense_base, rng.randrange(4)) for _ in range(60)]
    texts += [
        apply_random_edits(rng, loose_base, rng.randrange(1, 9)) for _ in range(60)
    ]
    texts += [passage + generate_words(rng, rng.randrange(4, 30)) for _ in range(60)]
    texts += [
        chain := apply_random_edits(rng, chain, rng.choice([2, 7])) for _ in range(40)
    ]
    texts += [generate_words(rng, 40) for _ in range(30)]
    rng.shuffle(texts)
    threshold_pair = ["a b c d e", "a b c d e f"]
    return [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, *threshold_pair, *map(" ".join, texts)]


def test_groups_match_all_pairs_reference(spark):
    result_df = duplicate_groups(make_edge_case_df(spark, make_document_rows(corpus())))
    assert_same_rows(result_df, expected_groups(corpus(), 5))


def test_tiling_skewed_keys_preserves_groups(spark, as_if_huge):
    result_df = duplicate_groups(
        make_document_df(spark, make_document_rows(corpus())),
        MinHashConfig(2),
        block_rows=6,
    )
    assert_same_rows(result_df, expected_groups(corpus(), 2))


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_signatures_within_max_distance_share_a_key(errors):
    config = MinHashConfig(chunk_errors=errors)
    rng = np.random.default_rng(0)
    signature = rng.integers(
        256, size=(config.chunks, config.chunk_symbols), dtype=np.uint8
    )
    # Worst case: every chunk except the last has one more mismatch than allowed.
    at_limit = signature ^ (
        rng.permuted(np.indices(signature.shape)[1], axis=1) <= errors
    )
    over_limit = at_limit.copy()
    mismatch_index = np.argmax(signature[-1] != at_limit[-1])
    at_limit[-1, mismatch_index] = signature[-1, mismatch_index]
    assert (signature != at_limit).sum() == config.most_distance
    keys = config.keys(np.stack([signature, at_limit, over_limit]).reshape(3, -1))
    assert len(np.intersect1d(keys[0], keys[1])) == 1
    assert len(np.intersect1d(keys[0], keys[2])) == 0


def test_signature_hamming_distance_reflects_jaccard_similarity():
    config = MinHashConfig(shingle_words=1)
    spans = [(pair_id, start) for pair_id in range(2000) for start in (0, 10)]
    texts = [
        " ".join(f"w{pair_id}-{start + i}" for i in range(90))
        for pair_id, start in spans
    ]
    symbols = to_symbol_matrix(
        list(map(config.signature, config.shingle_sets(pa.array(texts))))
    )
    distances = (symbols[::2] != symbols[1::2]).sum(axis=1)
    assert distances.mean() == pytest.approx(0.2 * symbols.shape[1], rel=0.02)
    assert distances.var() == pytest.approx(0.2 * 0.8 * symbols.shape[1], rel=0.1)
    assert distances.max() <= config.most_distance


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_document_df(spark, [])).isEmpty()
