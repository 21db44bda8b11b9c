"""Quality rules whose thresholds adapt to each language and source.

Long words are normal in German, and symbols are normal in source code. Each signal therefore gets a
quantile sketch per language and source, and a document fails if it is an outlier within its own
group. Thresholds are Tukey-style fences beyond the quantiles rather than quantile cutoffs, so a
clean group loses no documents. Only built-in expressions are used, and text is never shuffled.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm import quantiles
from skyledger.llm.rows import join_by_id, deduplicate_by_id
from skyledger.llm.words import has_word, lines, words
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize

GROUP_KEY = ("lang", "source")
NGRAM_SIZE = 3


@dataclass(frozen=True)
class QualitySignal:
    """The ratio of two counts from ``compute_text_stats``.

    ``least_spread`` is a lower bound on the spread. Without it, the slightest deviation would count
    as an outlier in a group whose documents nearly all have the same value.
    """

    numerator: str
    denominator: str
    least_spread: float
    has_lower_fence: bool = False

    def value(self) -> Column:
        """Return the ratio, or null for a text without words."""
        return F.try_divide(self.numerator, self.denominator)


SIGNALS: Mapping[str, QualitySignal] = {
    "word_length": QualitySignal("word_chars", "n_words", 0.4, has_lower_fence=True),
    "symbols": QualitySignal("n_symbols", "n_words", 0.03),
    "duplicate_lines": QualitySignal("n_dup_lines", "n_lines", 0.1),
    "repeated_words": QualitySignal("n_repeat_words", "n_words", 0.08),
    "capitals": QualitySignal("n_capitals", "word_chars", 0.04),
    "non_letters": QualitySignal("n_non_letters", "word_chars", 0.04),
}


@dataclass(frozen=True)
class QualityRules:
    """Base rules that apply to every group, and parameters for the adaptive outlier fences.

    A fence lies ``reach`` times the spread beyond the ``tail`` or ``1 - tail`` quantile, where the
    spread is that quantile's distance from the median. A group with fewer than ``least_documents``
    falls back to the merged sketch of its language, and has no fences if that is also too small.
    """

    least_words: int = 50
    most_repeated_percent: int = 50
    tail: float = 0.2
    reach: float = 4.0
    least_documents: int = 30


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's text statistics with ``base_failed``, ``outliers`` and ``kept``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``; other columns are ignored. A null
    or empty text has no words and fails the base rules. Long texts are not truncated. A null
    language or source forms its own group. Every row is evaluated and counted, including
    duplicates and rows with a null id. A value exactly on a fence passes. Empty input produces
    empty output.
    """
    stats = materialize(compute_text_stats(docs))
    with_fences = LookupTable.of(
        compute_fences(sketch_signals(stats), rules), GROUP_KEY
    ).join(stats, "left")

    def flag_outlier(name: str, signal: QualitySignal) -> Column:
        fence = F.col("fences")[name]
        too_low = (signal.value() < fence["lower"]) & F.lit(signal.has_lower_fence)
        return F.when(too_low | (signal.value() > fence["upper"]), name)

    outliers = F.array_compact(
        F.array(*(flag_outlier(*entry) for entry in SIGNALS.items()))
    )
    is_repetitive = 100 * F.col("n_repeat_words") > rules.most_repeated_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.least_words) | is_repetitive
    return with_fences.select(
        *stats.columns,
        base_failed.alias("base_failed"),
        outliers.alias("outliers"),
        (~base_failed & (F.size(outliers) == 0)).alias("kept"),
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Filter ``deduplicate_by_id(docs)`` to rows ``evaluate_quality`` keeps, with all columns."""
    docs = deduplicate_by_id(docs)
    rejected_ids = evaluate_quality(docs, rules).where(~F.col("kept")).select("doc_id")
    return join_by_id(docs, materialize(rejected_ids), "left_anti")


def sketch_signals(stats: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and ``signal`` from ``compute_text_stats``."""
    entries = [
        F.struct(F.lit(name).alias("signal"), signal.value().alias("value"))
        for name, signal in SIGNALS.items()
    ]
    signal_values = stats.select(*GROUP_KEY, F.inline(F.array(*entries)))
    return quantiles.build_sketch(signal_values, [*GROUP_KEY, "signal"], "value")


def compute_fences(
    sketches: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return a ``fences`` map from signal to ``lower`` and ``upper`` per language and source.

    ``sketches`` may be a union of outputs of ``sketch_signals``, such as one per crawl.
    """
    sketches = materialize(sketches)
    probabilities = {"low": rules.tail, "median": 0.5, "high": 1 - rules.tail}
    min_spreads = F.map_from_arrays(
        F.lit(list(SIGNALS)),
        F.lit([signal.least_spread for signal in SIGNALS.values()]),
    )

    def margin(quantile_col: str) -> Column:
        spread = F.abs(F.col(quantile_col) - F.col("median"))
        return rules.reach * F.greatest(spread, min_spreads[F.col("signal")])

    def compute_fences_by(key_cols: list[str], output_col: str) -> DataFrame:
        lower = F.col("low") - margin("low")
        upper = F.col("high") + margin("high")
        fence = F.struct(lower.alias("lower"), upper.alias("upper"))
        estimates = quantiles.estimate_quantiles(
            quantiles.merge(sketches, key_cols), key_cols, probabilities
        )
        return estimates.select(
            *key_cols,
            F.when(estimates["count"] >= rules.least_documents, fence).alias(
                output_col
            ),
        )

    language_fences = LookupTable.of(
        compute_fences_by(["lang", "signal"], "shared"), ["lang", "signal"]
    )
    joined = language_fences.join(compute_fences_by([*GROUP_KEY, "signal"], "own"))
    entry = F.struct("signal", F.coalesce("own", "shared"))
    return joined.groupBy(*GROUP_KEY).agg(
        F.map_from_entries(F.collect_list(entry)).alias("fences")
    )


def compute_text_stats(docs: DataFrame) -> DataFrame:
    """Return each row's id, language and source with exact counts over the full text.

    ``n_dup_lines`` counts lines that contain a word and duplicate an earlier line.
    ``n_repeat_words`` counts the words covered by any trigram that occurs more than once.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = (
        docs.select("doc_id", *GROUP_KEY, text.alias("text"))
        .withColumn("lines", evaluate_once(F.filter(lines("text"), has_word)))
        .withColumn("words", evaluate_once(words("text")))
        .withColumn("hashed", evaluate_once(_hash_ngrams(F.col("words"))))
        .withColumn(
            "suspects",
            evaluate_once(_candidate_repeat_ngrams(F.col("words"), F.col("hashed"))),
        )
    )
    stat_exprs = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_words_in_repeats(F.col("suspects")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("text", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("text", F.lit(r"[^\p{L}\p{M}\s]")),
    }
    return tokenized.select(
        "doc_id",
        *GROUP_KEY,
        *(expr.cast("long").alias(name) for name, expr in stat_exprs.items()),
    )


def _hash_ngrams(word_array: Column) -> Column:
    """Pack each n-gram's hash (high bits) and start (low bits) into a long, sorted by hash."""

    def pack_hash_and_start(word: Column, start: Column) -> Column:
        next_words = [
            F.get(word_array, start + offset) for offset in range(1, NGRAM_SIZE)
        ]
        return F.shiftleft(F.hash(word, *next_words).cast("long"), 32).bitwiseOR(start)

    num_ngrams = F.greatest(F.size(word_array) - (NGRAM_SIZE - 1), F.lit(0))
    return F.sort_array(
        F.transform(F.slice(word_array, 1, num_ngrams), pack_hash_and_start)
    )


def _candidate_repeat_ngrams(word_array: Column, ngram_hashes: Column) -> Column:
    """Return the ``text`` and ``start`` of the few n-grams that share a hash, sorted by text."""

    def decode_ngram(entry: Column) -> Column:
        start = entry.bitwiseAND(0x7FFFFFFF).cast("int")
        text = F.concat_ws(
            " ", *(F.get(word_array, start + offset) for offset in range(NGRAM_SIZE))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    collisions = _filter_repeated_elements(
        ngram_hashes, lambda entry: F.shiftright(entry, 32)
    )
    return F.sort_array(F.transform(collisions, decode_ngram))


def _count_words_in_repeats(candidates: Column) -> Column:
    starts = _filter_repeated_elements(candidates, lambda ngram: ngram["text"])["start"]
    covered_positions = F.transform(
        starts, lambda start: F.sequence(start, start + (NGRAM_SIZE - 1))
    )
    return F.size(F.array_distinct(F.flatten(covered_positions)))


def _filter_repeated_elements(
    sorted_array: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the elements of a sorted array whose key occurs more than once."""

    def has_adjacent_duplicate(element: Column, idx: Column) -> Column:
        previous = F.get(sorted_array, idx - 1)
        following = F.get(sorted_array, idx + 1)
        return (key(element) == key(previous)) | (key(element) == key(following))

    return F.filter(sorted_array, has_adjacent_duplicate)
