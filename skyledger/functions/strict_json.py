"""Strict, typed JSON parsing using Spark's variant type.

``from_json`` cannot distinguish a missing key from a null and silently coerces numbers to strings.
A variant preserves both distinctions, so one parse is enough to report the exact validation error.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure the variant parser to keep the last value of a duplicate key instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_with_sentinel(text: Column) -> Column:
    """Parse ``text`` wrapped in the array ``[text, sentinel]``, using its hash as the sentinel.

    The parser stops after the first value and would otherwise accept trailing content. The sentinel
    is the second element only if the text is exactly one JSON value.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    return F.when(F.is_valid_utf8(text), F.try_parse_json(wrapped))


def is_single_value(text: Column, parsed: Column) -> Column:
    """Return whether ``text`` is one JSON value, given its ``parse_with_sentinel`` result."""
    return F.try_variant_get(parsed, "$[1]", "long").eqNullSafe(F.xxhash64(text))


def is_single_object(text: Column, parsed: Column) -> Column:
    """Return whether ``text`` is exactly one JSON object."""
    return is_single_value(text, parsed) & text.rlike(r"\A\s*\{")


def get_field(parsed: Column, path: str) -> Column:
    """Return the variant at a dotted ``path``: SQL null if missing, variant null if JSON null."""
    return F.try_variant_get(parsed, f"$[0].{path}", "variant")


def as_text(value: Column) -> Column:
    """Return the contents of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    is_numeric = F.substring(F.schema_of_variant(value), 1, 7).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )
    return F.when(is_numeric, value.try_cast("double"))


def as_integer(value: Column) -> Column:
    """Return a 32-bit JSON integer with no fraction or exponent, or null for any other value."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("int"))
