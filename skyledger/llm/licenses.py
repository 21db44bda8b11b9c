"""Detect licences by matching normalised text against templates.

Similarity is the Dice coefficient over distinct word bigrams. A licence may span a whole document
or a single sentence, so the full text and each paragraph, line and sentence are compared.
Passages are joined to templates on bigram, with a length filter that drops pairs that cannot reach
the threshold. Documents that share too few bigrams with every template are filtered out before
being split into passages. Only built-in Spark expressions are used.
"""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.license_templates import TEMPLATES, LicenseTemplate
from skyledger.llm.rows import join_by_id, deduplicate_by_id, repartition_if_small
from skyledger.operators.keyed import first_per_key
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize

# Delimiter regex for each passage unit.
PASSAGE_DELIMITERS = {"paragraph": r"\n\s*\n", "line": "\n", "sentence": r"[.!?]\s|\n"}
WHOLE_TEXT_UNIT = "text"

# Copyright years and holders vary between copies, so they are stripped before matching.
_COPYRIGHT_PATTERN = (
    r"copyright\W{1,3}(?:c\W{1,3})?\d{4}.{0,80}?"
    r"(?=all rights|licensed |released |distributed |\r|\n|$)"
)
_PASSAGE_KEY = ("doc_id", "unit", "number")
_TEMPLATE_ARRAY_TYPE = "array<struct<template: int, license: string, text: string>>"
_NON_ALPHANUMERIC_PATTERN = r"[^\p{L}\p{N}]+"


def scan_licenses(
    docs: DataFrame, templates: Iterable[LicenseTemplate] = TEMPLATES, percent: int = 80
) -> DataFrame:
    """Return each document's best ``license``, its ``dice`` score and all ``matches``.

    ``docs`` is deduplicated with ``deduplicate_by_id``. A passage is assigned the licence of its
    best template if the Dice coefficient is at least ``percent``. ``matches`` holds the best
    passage for each detected licence, highest score first, with its ``unit`` and its zero-based
    ``number`` within that unit. Ties are broken by licence identifier, ascending.

    If nothing matches, as with null or empty text, ``matches`` is empty and ``license`` and
    ``dice`` are null. Long texts are not truncated. Columns other than ``doc_id`` and ``text`` are
    ignored. Empty input returns an empty DataFrame.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    docs = deduplicate_by_id(docs).select("doc_id", "text")
    matched = _match_passages(
        repartition_if_small(docs),
        _build_bigram_index(docs.sparkSession, templates),
        percent,
    )
    best = first_per_key(matched, _PASSAGE_KEY, [F.desc("dice"), "license"])
    best = first_per_key(
        best, ["doc_id", "license"], [F.desc("dice"), "unit", "number"]
    )
    sortable_match = F.struct(
        -F.col("dice"), F.struct("license", "dice", "unit", "number").alias("match")
    )
    matches = F.sort_array(F.collect_list(sortable_match))["match"].alias("matches")
    return docs.join(best.groupBy("doc_id").agg(matches), "doc_id", "left").select(
        "doc_id",
        F.col("matches")[0]["license"].alias("license"),
        F.col("matches")[0]["dice"].alias("dice"),
        F.coalesce("matches", F.array()).alias("matches"),
    )


def _build_bigram_index(
    spark: SparkSession, templates: Iterable[LicenseTemplate]
) -> LookupTable:
    """Build an inverted index from ``bigram`` to ``template``, ``license`` and ``template_size``."""
    templates_json = json.dumps(
        [{"template": i, **template._asdict()} for i, template in enumerate(templates)]
    )
    templates_df = spark.range(1).select(
        F.inline(F.from_json(F.lit(templates_json), _TEMPLATE_ARRAY_TYPE))
    )
    bigrams = _explode_bigrams(_normalise_text(templates_df)).withColumnRenamed(
        "size", "template_size"
    )
    return LookupTable.of(bigrams, ["bigram"])


def _match_passages(docs: DataFrame, index: LookupTable, percent: int) -> DataFrame:
    """Return ``license`` and ``dice`` for each passage-template pair that meets the threshold."""

    def meets_size_bound(size_col: str, other_size_col: str) -> Column:
        return (200 - percent) * F.col(size_col) >= percent * F.col(other_size_col)

    overlaps = index.join(_explode_bigrams(_normalise_text(docs))).groupBy(
        "doc_id", "template", "template_size"
    )
    candidates = (
        overlaps.count()
        .where(meets_size_bound("count", "template_size"))
        .select("doc_id")
    )
    passages = _split_passages(
        _normalise_text(join_by_id(docs, materialize(candidates.distinct())))
    )

    length_filter = meets_size_bound("size", "template_size") & meets_size_bound(
        "template_size", "size"
    )
    joined = index.join(_explode_bigrams(passages)).where(length_filter)
    size_sum = (F.col("size") + F.col("template_size")).alias("sizes")
    overlap_counts = joined.groupBy(
        *_PASSAGE_KEY, "template", "license", size_sum
    ).count()
    matched = overlap_counts.where(200 * F.col("count") >= percent * F.col("sizes"))
    return matched.withColumn("dice", 2 * F.col("count") / F.col("sizes"))


def _normalise_text(df: DataFrame) -> DataFrame:
    """Lowercase ``text``, standardise the spelling of "license" and strip copyright statements."""
    normalised = F.regexp_replace(F.lower("text"), "licenc", "licens")
    return df.withColumn("text", F.regexp_replace(normalised, _COPYRIGHT_PATTERN, " "))


def _split_passages(docs: DataFrame) -> DataFrame:
    """Return one row per passage, including the full text. Skip units that don't split the text."""
    units = [(WHOLE_TEXT_UNIT, F.array("text"))]
    units += [
        (unit, F.split("text", delimiter))
        for unit, delimiter in PASSAGE_DELIMITERS.items()
    ]
    unit_structs = [
        F.struct(F.lit(unit).alias("unit"), parts.alias("parts"))
        for unit, parts in units
    ]
    split_docs = docs.select("doc_id", F.inline(F.array(*unit_structs)))
    split_docs = split_docs.where(
        (F.size("parts") > 1) | (F.col("unit") == WHOLE_TEXT_UNIT)
    )
    return split_docs.select(
        "doc_id", "unit", F.posexplode("parts").alias("number", "text")
    )


def _explode_bigrams(df: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per distinct ``bigram``, with the distinct count as ``size``."""
    words = F.array_remove(F.split("text", _NON_ALPHANUMERIC_PATTERN), "")
    passthrough_cols = [name for name in df.columns if name != "text"]
    next_words = F.slice("words", 2, F.size("words"))
    bigram_hashes = F.transform(
        next_words, lambda word, i: F.xxhash64(F.get("words", i), word)
    )
    tokenised = df.select(*passthrough_cols, evaluate_once(words).alias("words"))
    bigram_sets = tokenised.select(
        *passthrough_cols, F.array_distinct(bigram_hashes).alias("bigrams")
    )
    # Spark infers filters from a nullable size or a bare array, which would compute each set twice.
    bigram_sets = bigram_sets.withColumn(
        "size", F.coalesce(F.size("bigrams"), F.lit(0)).cast("long")
    )
    bigram = F.explode(F.when(F.col("size") > 0, F.col("bigrams"))).alias("bigram")
    return bigram_sets.select(*passthrough_cols, "size", bigram)
