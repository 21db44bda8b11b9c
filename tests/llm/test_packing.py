"""Test that token IDs match the reference tokenizer and that sequence packing is lossless."""

import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import tokens
from skyledger.llm.packing import assemble_sequences, best_two_fit, pack_sequences
from skyledger.llm.tokens import TOKEN_ID_DTYPE, CachingEncoder, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    make_document_df,
    make_document_rows,
    generate_words,
    add_conflicting_columns,
)


def get_tokenizer_path(name="word_bpe_49k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_caching_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "MOST_CACHED_WORDS", 50)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer.to_str())
    for texts in (
        EDGE_CASE_TEXTS[:3],
        EDGE_CASE_TEXTS[:7],
        EDGE_CASE_TEXTS,
        EDGE_CASE_TEXTS[::-1],
    ):
        token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        expected = [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_best_two_fit_swaps_smallest_chunk_for_two_to_save_a_sequence():
    assert list(best_two_fit({5: 1, 4: 2, 3: 1, 2: 2}, 10)) == [
        ([5, 3, 2], 1),
        ([4, 4, 2], 1),
    ]


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 10**12)))
def test_packing_plan_is_compact_and_uses_each_chunk_once(length_counts):
    plan = list(best_two_fit(length_counts, 40))
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert sum(pattern) <= 40
        for length in pattern:
            packed_counts[length] += repeats
    assert packed_counts == length_counts
    assert len(plan) <= 4 * len(length_counts)
    assert sum(repeats for pattern, repeats in plan if sum(pattern) <= 20) <= 1


def test_packed_sequences_preserve_all_documents(spark):
    rng, capacity = random.Random(8), 256
    texts = [*EDGE_CASE_TEXTS, "a " * 255, "a " * 256]
    texts += [" ".join(generate_words(rng, rng.randrange(90))) for _ in range(400)]
    docs_df = make_edge_case_df(spark, make_document_rows(texts))
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    expected = Counter()
    for row in docs_df.collect():
        token_ids = (*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 0)
        expected.update(
            (row.doc_id, token_ids[start : start + capacity])
            for start in range(0, len(token_ids), capacity)
        )

    packed_df = pack_sequences(
        add_conflicting_columns(
            tokenize_documents(docs_df, get_tokenizer_path(), capacity, 0)
        ),
        capacity,
    )
    assert packed_df.where(f"start <> piece * {capacity} OR rank <> 'extra'").isEmpty()
    sequences = assemble_sequences(packed_df).collect()
    actual = Counter()
    for sequence in sequences:
        token_ids = np.frombuffer(sequence.ids, TOKEN_ID_DTYPE)
        assert len(token_ids) <= capacity and sequence.offsets[0] == 0
        actual.update(
            zip(
                sequence.doc_ids,
                map(tuple, np.split(token_ids, sequence.offsets[1:])),
                strict=True,
            )
        )
    assert actual == expected
    assert (
        len(sequences)
        < 1.01 * sum(len(token_ids) for _, token_ids in expected.elements()) / capacity
    )


def test_handles_empty_input_and_rejects_oversized_chunk(spark):
    assert pack_sequences(
        tokenize_documents(make_document_df(spark, []), get_tokenizer_path(), 8, 0), 8
    ).isEmpty()
    with pytest.raises(ValueError, match="no length from 1 to 8"):
        pack_sequences(spark.sql("SELECT 0 AS doc_id, 0 AS piece, 9 AS length"), 8)
