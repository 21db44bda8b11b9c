"""Console output for query results."""

import sys

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def print_rows(df: DataFrame) -> None:
    """Print every row as a line of JSON, fetching one partition at a time."""
    json_df = df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"}))
    for (line,) in json_df.toLocalIterator():
        print(line)
    sys.stdout.flush()
