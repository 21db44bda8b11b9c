"""Builders for small synthetic test corpora."""

import random
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.schemas import LONG, STRING, build_schema
from skyledger.sources.tables import create_local_df

DOCUMENT_SCHEMA = build_schema(doc_id=LONG, text=STRING, lang=STRING, source=STRING)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "id",
        "size",
        "rank",
        "position",
        "line",
        "words",
        "count",
        "key",
        "label",
        "draw",
    ),
    *(
        "kept",
        "removed",
        "_removed",
        "_other_id",
        "copies",
        "shard",
        "slot",
        "payload",
        "verdict",
    ),
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE",
    "  two\twords \r\n\n",
    "Ünï cödé no-break 字 字 😀 a\x1cb c <|endoftext|> it's é ́",
    "again " * 300,
    " ".join(f"long{number % 9973}" for number in range(30_000)),
)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: random.Random, count: int, syllables: int = 3) -> list[str]:
    """Generate ``count`` random words, about 20% of which are stop words."""
    syllable_pool = [
        consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"
    ]
    stop_words = ("the", "of", "and")
    return [
        (
            rng.choice(stop_words)
            if rng.random() < 0.2
            else "".join(rng.choices(syllable_pool, k=syllables))
        )
        for _ in range(count)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``num_edits`` substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(num_edits):
        index = rng.randrange(len(words) + 1)
        num_deleted, num_inserted = rng.choice([(1, 1), (0, 1), (1, 0)])
        words[index : index + num_deleted] = generate_words(rng, num_inserted)
    return words


def make_document_rows(
    texts: list, lang: str | None = "en", source: str | None = "web"
) -> list[tuple]:
    return [(doc_id, text, lang, source) for doc_id, text in enumerate(texts)]


def make_document_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_local_df(spark, rows, DOCUMENT_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")}
    )


def make_edge_case_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build documents with conflicting columns, plus exact and null-ID copies of the last row."""
    return add_conflicting_columns(
        make_document_df(spark, [*rows, rows[-1], (None, *rows[-1][1:])])
    )
