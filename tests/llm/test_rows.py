"""Test row deduplication by ID."""

from skyledger.llm.rows import deduplicate_by_id
from tests.comparison import assert_same_rows
from tests.llm.corpus import make_document_df


def test_deduplicate_by_id_is_independent_of_input_order(spark):
    rows = [
        (1, "b", "en", "web"),
        (1, "a", "de", None),
        (2, None, None, None),
        (None, "c", "en", "web"),
    ]
    for input_rows in (rows, rows[::-1]):
        assert_same_rows(
            deduplicate_by_id(make_document_df(spark, input_rows)), rows[1:3]
        )
