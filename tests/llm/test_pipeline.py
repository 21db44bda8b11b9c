"""Test the five pipeline stages end to end on a corpus with injected defects."""

import random
from collections import Counter

import corpus_pipeline
from skyledger.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_edge_case_df,
    make_document_df,
    generate_words,
)


def wrap_words(words, width):
    return "\n".join(
        " ".join(words[start : start + width]) for start in range(0, len(words), width)
    )


def test_each_stage_processes_previous_stage_output(spark):
    rng = random.Random(9)
    clean_docs = [generate_words(rng, 120) for _ in range(60)] + [
        generate_words(rng, 3000)
    ]
    unique_lines = wrap_words(generate_words(rng, 60), 30)
    defective_texts = {
        100: wrap_words(generate_words(rng, 120), 30).upper(),
        101: wrap_words(clean_docs[0], 30),
        102: f"{unique_lines}\n{wrap_words(clean_docs[1][:60], 30)}",
        103: wrap_words(clean_docs[2], 12),
        **dict(enumerate(EDGE_CASE_TEXTS, 104)),
    }
    texts = defective_texts | {
        doc_id: wrap_words(words, 30) for doc_id, words in enumerate(clean_docs)
    }
    docs_df = make_edge_case_df(
        spark,
        [
            (doc_id, text, None, ["a", "b", None][doc_id % 3])
            for doc_id, text in texts.items()
        ],
    )

    expected_columns = [*docs_df.columns, "n_chars"]
    rows_by_stage = {}
    docs_df = docs_df.selectExpr("*", "CAST(length(text) AS long) AS n_chars")
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == expected_columns
        docs_df = materialize(stage(spark, docs_df, "unused"))
        rows_by_stage[name] = docs_df.collect()
    id_counts = {
        name: Counter(row.doc_id for row in rows)
        for name, rows in rows_by_stage.items()
    }

    assert id_counts["quality_rules"] == Counter([*range(61), 101, 102, 103])
    assert id_counts["line_dedup"] == Counter([*range(61), 102, 103])
    for row in rows_by_stage["line_dedup"]:
        assert row.text == (unique_lines if row.doc_id == 102 else texts[row.doc_id])
        assert row.n_chars == len(row.text)
    assert id_counts["near_dedup"] == Counter([*range(61), 102])
    assert id_counts["source_mix"].keys() < id_counts["near_dedup"].keys()
    assert max(id_counts["source_mix"].values()) == 2
    assert (
        Counter(row.doc_id for row in rows_by_stage["packing"] if row.piece == 0)
        == id_counts["source_mix"]
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    make_document_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
