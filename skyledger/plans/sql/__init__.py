"""Reference DuckDB SQL queries that define the plans' expected results for the tests.

Each ``.sql`` file is one query over the recorded tables. A first line of ``-- uses: a, b`` declares
dependencies on other files, whose results become available as CTEs of the same name.
"""

import re
from pathlib import Path

_SQL_DIR = Path(__file__).parent


def names() -> list[str]:
    """Return the sorted names of the available reference queries."""
    return sorted(path.stem for path in _SQL_DIR.glob("*.sql"))


def build_query(query_name: str) -> str:
    """Build the full SQL for ``query_name``, with its dependencies as common table expressions."""
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})"
        for cte_name, sql in _resolve_ctes(query_name).items()
    )
    return f"WITH {ctes}\nSELECT * FROM {query_name}"


def _resolve_ctes(query_name: str) -> dict[str, str]:
    sql = (_SQL_DIR / f"{query_name}.sql").read_text(encoding="utf-8")
    uses_match = re.match(r"-- uses: (.*)", sql)
    ctes = {}
    for dependency in uses_match[1].split(", ") if uses_match else []:
        ctes |= _resolve_ctes(dependency)
    return ctes | {query_name: sql}
