"""Mix sources to target weights by Pareto order sampling.

A source whose target is 2.3 times its word count contributes two guaranteed copies of every
document, plus a sample for the remaining 0.3. The sample has a fixed size and unequal inclusion
probabilities: documents are ranked by their random odds divided by their inclusion odds, and the
lowest are selected (Rosén, "On sampling with probability proportional to size", 1997).

A fixed document count only fixes the word count if the documents have similar lengths, so each
source is stratified by document length.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.rows import join_by_id, deduplicate_by_id, rank_within_group
from skyledger.llm.words import words
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize

CLASSES_PER_DOUBLING = 8

_STRATUM_KEY = ("source", "length_class")


def compute_mixture(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    most_copies: int = 3,
    priority: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mixture.

    ``docs`` is deduplicated with ``deduplicate_by_id``. The word budget, ``share`` of the total
    word count, is allocated in proportion to each ``source``'s ``weight`` in ``weights``. Each
    ``target`` is capped at ``most_copies`` times its ``source_size``, and the excess is
    redistributed to the other sources by weight. ``priority``, from 0 to 1, raises a document's
    sampling probability within its source; null is treated as 0. The result also includes the
    document's ``size`` in words, its ``inclusion`` probability and the words ``taken`` from it
    across all copies.

    A null source is treated as a separate source, and sources without a positive weight contribute
    nothing. Null or empty texts have size 0 and get no copies; long texts are never truncated.
    Sampling is deterministic: random values are derived from the id and the seed, and ties are
    broken by the smaller id. Other columns of ``docs`` are ignored. Empty input returns an empty
    DataFrame.
    """
    if share < 0 or most_copies < 1:
        raise ValueError(
            "share must not be negative, and most_copies must be 1 or more"
        )
    raw_priority = (
        F.lit(0.0) if priority is None else F.nanvl(priority.cast("double"), F.lit(0.0))
    )
    doc_sizes = deduplicate_by_id(docs).select(
        "doc_id",
        "source",
        F.size(words("text")).cast("long").alias("size"),
        F.least(F.greatest(raw_priority, F.lit(0.0)), F.lit(1.0)).alias("priority"),
    )
    doc_sizes = materialize(doc_sizes)
    targets = LookupTable.of(
        _compute_source_targets(doc_sizes, weights, share, most_copies), ["source"]
    )
    doc_odds = materialize(
        _with_inclusion_odds(targets.join(doc_sizes), most_copies, seed)
    )

    ranked = rank_within_group(doc_odds, _STRATUM_KEY, ["odds_ratio", "doc_id"])
    ranked = LookupTable.of(_compute_sample_sizes(doc_odds), _STRATUM_KEY).join(
        ranked, "left"
    )
    copies = F.col("certain") + (F.col("rank") < F.zeroifnull("sample_size")).cast(
        "int"
    )
    return ranked.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        "source",
        copies.alias("copies"),
        "inclusion",
    )


def replicate_documents(docs: DataFrame, mixture: DataFrame) -> DataFrame:
    """Repeat each row of ``deduplicate_by_id(docs)``, unchanged, as ``compute_mixture`` specifies."""
    packed_docs = deduplicate_by_id(docs).select("doc_id", F.struct("*").alias("row"))
    selected = join_by_id(
        packed_docs, materialize(mixture.where("copies > 0").select("doc_id", "copies"))
    )
    return selected.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def type_token_ratio(text_col: str = "text") -> Column:
    """Return the ratio of distinct to total words, a ``priority`` that penalises repetition."""

    def distinct_ratio(tokens: Column) -> Column:
        return F.try_divide(F.size(F.array_distinct(tokens)), F.size(tokens))

    return F.transform(F.array(words(text_col)), distinct_ratio)[0]


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, most_copies: int
) -> DataFrame:
    """Return each source's ``source_size``, ``target`` and word-weighted ``mean_priority``."""
    weights = LookupTable.of(
        weights.groupBy("source").agg(F.sum("weight").alias("weight")), ["source"]
    )
    mean_priority = F.try_divide(
        F.sum(F.col("priority") * F.col("size")), F.sum("size")
    )
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.round(mean_priority, 9).alias("mean_priority"),
    )
    sources = materialize(weights.join(sources, "left"))
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * most_copies

    # Water-filling: increase the words per unit of weight until no further source reaches its cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = cap <= words_per_weight * weight
        num_capped, remaining_words, remaining_weight = sources.agg(
            F.count_if(is_capped),
            share * F.sum("source_size") - F.zeroifnull(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not remaining_weight:
            target = F.least(words_per_weight * weight, cap.cast("double")).alias(
                "target"
            )
            return sources.select("source", "source_size", "mean_priority", target)
        words_per_weight = max(words_per_weight, remaining_words / remaining_weight)
        prev_num_capped = num_capped


def _with_inclusion_odds(df: DataFrame, most_copies: int, seed: int) -> DataFrame:
    """Add ``certain`` (guaranteed copies), ``inclusion``, ``length_class`` and ``odds_ratio``."""
    has_words = F.col("size") > 0
    epochs = F.least(F.col("target") / F.col("source_size"), F.lit(float(most_copies)))
    epochs = F.when(has_words, epochs).otherwise(0.0)
    fraction = epochs - F.floor(epochs)
    # The priority adjustment keeps the probability in [0, 1] and preserves the source's expected
    # word count.
    inclusion = fraction + F.least(fraction, 1 - fraction) * (
        F.col("priority") - F.zeroifnull("mean_priority")
    )
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("mix"), "doc_id"), 12) + 0.5
    ) / 2**52
    length_class = F.when(has_words, F.floor(CLASSES_PER_DOUBLING * F.log2("size")))
    return df.select(
        "*",
        F.floor(epochs).cast("int").alias("certain"),
        inclusion.alias("inclusion"),
        length_class.alias("length_class"),
    ).withColumn("odds_ratio", F.try_divide(_odds(uniform), _odds(F.col("inclusion"))))


def _odds(probability: Column) -> Column:
    return F.coalesce(F.try_divide(probability, 1 - probability), F.lit(float("inf")))


def _compute_sample_sizes(doc_odds: DataFrame) -> DataFrame:
    """Compute each stratum's ``sample_size``, which is independent of the random values.

    Length classes are rounded from longest to shortest, and each one's rounding error in words is
    carried over to the next. The final remainder is less than one document.
    """
    strata = doc_odds.where(F.col("inclusion") > 0).groupBy(*_STRATUM_KEY)
    strata = strata.agg(
        F.struct(
            F.count("*").alias("documents"),
            (F.sum("size") / F.count("*")).alias("mean_size"),
            F.round(F.sum(F.col("inclusion") * F.col("size")), 3).alias(
                "expected_words"
            ),
        ).alias("stratum")
    )

    def round_with_carry(acc: Column, stratum: Column) -> Column:
        target_words = acc["owed"] + stratum["expected_words"]
        rounded_count = F.greatest(
            F.round(target_words / stratum["mean_size"]).cast("long"), F.lit(0)
        )
        size = F.least(rounded_count, stratum["documents"])
        return F.struct(
            (target_words - size * stratum["mean_size"]).alias("owed"),
            size.alias("size"),
        )

    longest_first_window = Window.partitionBy("source").orderBy(F.desc("length_class"))
    strata = strata.withColumn(
        "so_far", F.collect_list("stratum").over(longest_first_window)
    )
    initial_acc = F.struct(
        F.lit(0.0).alias("owed"), F.lit(0).cast("long").alias("size")
    )
    rounded = F.aggregate("so_far", initial_acc, round_with_carry)
    return strata.select(*_STRATUM_KEY, rounded["size"].alias("sample_size"))
