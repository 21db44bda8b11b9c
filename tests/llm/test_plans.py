"""Test the predefined corpus plans on the shared test tables."""

import zlib

import duckdb
import numpy as np
import pytest

from skyledger.llm import plans, sql
from skyledger.llm.__main__ import main
from tests.comparison import assert_same_rows, assert_same_table

REFERENCE_SQL_BY_PLAN = {
    plans.url_verdicts: sql.URL_VERDICTS,
    plans.near_duplicate_groups: sql.NEAR_DUPLICATE_GROUPS,
    plans.archived_pages: sql.ARCHIVED_PAGES,
}


@pytest.fixture(scope="module")
def tables(small):
    connection = duckdb.connect()
    for name in ("documents", "pages", "embeddings", "labels"):
        connection.read_parquet(f"{small.folder}/{name}.parquet").create_view(name)
    return connection


@pytest.mark.parametrize("plan", REFERENCE_SQL_BY_PLAN)
def test_plan_matches_reference_sql(plan, small, tables):
    result_df = plan(small.spark, small.folder)
    assert_same_table(
        result_df.toArrow(), tables.sql(REFERENCE_SQL_BY_PLAN[plan]).to_arrow_table()
    )


def test_nearest_neighbours_have_high_recall(small, tables):
    ground_truth = tables.sql("""
        SELECT asked.vec_id, other.vec_id FROM embeddings AS asked, embeddings AS other
        WHERE asked.vec_id % 50 = 0 AND asked.vec_id <> other.vec_id
        QUALIFY row_number() OVER (PARTITION BY asked.vec_id
            ORDER BY list_cosine_similarity(asked.embedding, other.embedding) DESC) <= 5
    """).fetchall()
    results = plans.nearest_neighbours(small.spark, small.folder)
    results = results.select("query_id", "vec_id").collect()
    assert len(results) == len(ground_truth)
    assert np.mean([tuple(row) in ground_truth for row in results]) >= 0.9


def test_detects_all_license_lines_without_false_positives(small, tables):
    expected_ids = tables.sql(
        "SELECT doc_id FROM documents WHERE regexp_matches(text, 'icense|rights')"
    )
    licensed_df = plans.document_licenses(small.spark, small.folder).where(
        "license IS NOT NULL"
    )
    assert_same_rows(licensed_df.select("doc_id"), expected_ids.fetchall())


def test_cli_writes_shard_manifest_with_sizes_and_checksums(small, tables, tmp_path):
    main(
        ["shard_manifest", f"--data={small.folder}", f"--output={tmp_path}/out"],
        small.spark,
    )
    manifest_df = small.spark.read.parquet(f"{tmp_path}/out").select(
        "doc_id", "size", "text_crc32"
    )
    texts = tables.sql("SELECT doc_id, encode(text) FROM documents").fetchall()
    assert_same_rows(
        manifest_df,
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts],
    )


def test_adaptive_quality_filter_agrees_with_labels(small, tables):
    verdicts_pdf = (
        plans.quality_verdicts(small.spark, small.folder)
        .where("NOT base_failed")
        .toPandas()
    )
    pass_rate_by_label = (
        verdicts_pdf.merge(tables.table("labels").df()).groupby("quality").kept.mean()
    )
    assert pass_rate_by_label[1] > 0.95
    assert pass_rate_by_label[0] < 0.35
