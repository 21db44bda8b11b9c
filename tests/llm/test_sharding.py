"""Test that each shard, and each contiguous slice of one, preserves the source distribution."""

from collections import Counter

import pyarrow.parquet as pq

from skyledger.llm.sharding import assign_shards, write_shards
from tests.comparison import assert_same_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_edge_case_df, make_document_df

SOURCES = ["hot"] * 601 + ["warm"] * 250 + [None] * 140 + ["rare"] * 11 + ["lone"]
ROWS = [
    (doc_id, EDGE_CASE_TEXTS[doc_id % 8], None, source)
    for doc_id, source in enumerate(SOURCES)
]


def select_shard_assignments(assigned_df):
    return assigned_df.select("shard", "slot", "doc_id")


def test_shards_are_balanced_and_stratified_by_source(spark, at_either_size):
    rows = sorted(
        select_shard_assignments(
            assign_shards(make_edge_case_df(spark, ROWS), 8)
        ).collect()
    )
    assert sorted(row.doc_id for row in rows) == list(range(len(ROWS)))
    for shard in range(8):
        shard_rows = [row for row in rows if row.shard == shard]
        assert len(shard_rows) in (125, 126)
        assert [row.slot for row in shard_rows] == list(range(len(shard_rows)))
        for shard_slice in (shard_rows, shard_rows[:20], shard_rows[50:90]):
            source_counts = Counter(SOURCES[row.doc_id] for row in shard_slice)
            for source, total in Counter(SOURCES).items():
                assert (
                    abs(source_counts[source] - total * len(shard_slice) / len(ROWS))
                    < 2
                )


def test_assignment_is_deterministic_per_seed_and_files_are_sorted_by_slot(
    spark, tmp_path
):
    docs_df = make_document_df(spark, [*ROWS, (-1, EDGE_CASE_TEXTS[-1], None, "hot")])
    assigned_df = assign_shards(docs_df, 3)
    assert_same_rows(
        select_shard_assignments(assign_shards(docs_df.repartition(5), 3)),
        select_shard_assignments(assigned_df),
    )
    assert (
        select_shard_assignments(assign_shards(docs_df, 3, seed=1))
        .intersect(select_shard_assignments(assigned_df))
        .count()
        < 20
    )

    write_shards(assigned_df, str(tmp_path / "shards"))
    part_files = sorted(tmp_path.glob("shards/*/*.parquet"))
    written_ids = [
        doc_id
        for part_file in part_files
        for doc_id in pq.read_table(part_file)["doc_id"].to_pylist()
    ]
    assert written_ids == [
        row.doc_id for row in sorted(select_shard_assignments(assigned_df).collect())
    ]


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_document_df(spark, []), 8).isEmpty()
