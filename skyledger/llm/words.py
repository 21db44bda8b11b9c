"""Column expressions for splitting text. Words are delimited by ASCII whitespace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyledger.functions.columns import ColumnOrName, any_of, as_column

# Whitespace characters, other than the space, that can occur within a line.
LINE_WHITE_SPACE = "\t\r\x0b\x0c"


def words(text: ColumnOrName) -> Column:
    """Split text into an array of words. Null input returns an empty array."""
    normalised = normalise_whitespace(
        F.coalesce(as_column(text), F.lit("")), "\n" + LINE_WHITE_SPACE
    )
    return F.array_remove(F.split(normalised, " "), "")


def normalise_whitespace(text: ColumnOrName, chars: str) -> Column:
    """Replace each of ``chars`` with a space, since splitting on a regex is much slower."""
    text = as_column(text)
    needs_replacement = any_of(text.contains(char) for char in chars)
    return F.when(
        needs_replacement, F.regexp_replace(text, f"[{chars}]", " ")
    ).otherwise(text)


def has_word(text: ColumnOrName) -> Column:
    """Return whether the text contains at least one word. Null input returns false."""
    return F.coalesce(as_column(text).rlike(r"\S"), F.lit(False))


def lines(text: ColumnOrName) -> Column:
    """Split text on line feeds, keeping empty lines. Null input returns null."""
    return F.split(as_column(text), "\n")
