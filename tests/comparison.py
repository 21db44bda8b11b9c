"""Helpers for comparing results, ignoring row order and floating-point noise."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from skyledger.plans import sql

TABLES = (
    "raw_observations",
    "topic_messages",
    "offset_commits",
    "api_responses",
    "locations",
)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with each recorded table registered as a view."""
    connection = duckdb.connect(config={"memory_limit": "4GB"})
    for name in TABLES:
        path = Path(folder, f"{name}.parquet")
        pattern = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(pattern)).create_view(name)
    return connection


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: DataFrame | Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = _sorted_rows(actual)
    expected = _sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        rows_match = all(
            _is_close(*pair, tolerance)
            for pair in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, wanted {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, query_name: str, folder: str) -> None:
    """Assert that ``result`` matches the named reference query run on the tables in ``folder``."""
    assert_same_table(
        result.toArrow(), _run_reference_query(folder, query_name).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same column names, types and rows."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    actual_rows, expected_rows = (
        zip(*table.to_pydict().values(), strict=True) for table in (actual, expected)
    )
    assert_same_rows(actual_rows, expected_rows)


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan that ``explain`` would print."""
    return df._jdf.queryExecution().executedPlan().toString()


def query_reference_rows(
    folder: str, query_name: str, query: str = "FROM it"
) -> list[tuple]:
    """Return the rows of ``query``, with the named reference query available as the CTE ``it``."""
    return _run_reference_query(folder, query_name, query).fetchall()


def query_reference_pdf(folder: str, query_name: str) -> pd.DataFrame:
    """Return the result of the named reference query as a pandas DataFrame."""
    return _run_reference_query(folder, query_name).to_arrow_table().to_pandas()


def _run_reference_query(
    folder: str, query_name: str, query: str = "FROM it"
) -> duckdb.DuckDBPyRelation:
    return connect_duckdb(folder).sql(
        f"WITH it AS ({sql.build_query(query_name)}) {query}"
    )


def _is_close(actual: object, expected: object, tolerance: float) -> bool:
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance / 1000, abs_tol=tolerance
        )
    return actual == expected


def _sorted_rows(rows: DataFrame | Iterable[Sequence]) -> list[tuple]:
    def sort_key(row: tuple) -> tuple:
        floats = [value for value in row if isinstance(value, float)]
        non_floats = [repr(value) for value in row if not isinstance(value, float)]
        return (
            non_floats,
            [f"{round(value, 6) + 0.0:.6f}" for value in floats],
            repr(row),
        )

    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, rows), key=sort_key)
