"""Remove near-duplicate lines, whose word set is similar to that of an earlier line.

This is an exact set-similarity join (Xiao et al., "Efficient similarity joins for near duplicate
detection", 2008). With each line's words sorted by ascending frequency, two similar lines must
share a word in their prefixes. Only those prefixes are joined, subject to a length filter, a
positional filter and a parity filter (Sandes et al., "Bitmap filter", 2020). The filters produce no
false negatives, and the remaining candidates are verified against the actual words.

One earlier match is enough to remove a line, so clusters of similar lines are not expanded into
all pairs. Exact duplicates are collapsed first. Each line is then compared with the earliest line
in the posting list of each of its prefix words, and only lines that are still unmatched are
compared with all their candidates. Only built-in Spark expressions are used.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import evaluate_once
from skyledger.llm.rows import (
    join_by_id,
    broadcast_if_small,
    deduplicate_by_id,
    unique_column_name,
)
from skyledger.llm.words import LINE_WHITE_SPACE, lines, normalise_whitespace, words
from skyledger.operators.lookup import LookupTable
from skyledger.sources.scratch import materialize, stores_result

# A token packs a word's frequency level, 2 * log2(count), into the bits above its hash. Two words
# with the same token still count as two, so a collision can only add candidates.
_HASH_BITS = 32
# Words at or above this level (1,024+ lines) are hot keys whose posting lists can be any length.
_HOT_TOKEN_LEVEL = 20
# Lines with more distinct words than this need a second parity bitmap to keep the filter selective.
_WORDS_PER_PARITY_BITMAP = 64

_LINE_KEY = ("doc_id", "line")
_MATCH_KEY = ("match_doc_id", "match_line")
_CONTENT_KEY = ("digest", "parity")
_POSTING_COLUMNS = (*_LINE_KEY, "size", "parity", "half_parity", "rest")


@dataclass(frozen=True)
class LineSimilarity:
    """Line matching settings. Lines match if their Jaccard similarity is at least ``percent``.

    Word frequencies are counted once per line across the corpus, in ``2 ** rarity_bits`` hash
    buckets, and every task holds one long per bucket. More buckets separate rare words better,
    which saves work on a large vocabulary. The bucket count never affects which lines are removed.
    """

    percent: int = 80
    rarity_bits: int = 18

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 <= self.rarity_bits <= 22):
            raise ValueError(
                "percent must be from 1 to 100, and rarity_bits from 0 to 22"
            )


def remove_similar_lines(
    docs: DataFrame,
    similarity: LineSimilarity = LineSimilarity(),
    report: str | None = "removed",
) -> DataFrame:
    """Remove the lines of ``text`` that match an earlier line in the corpus.

    ``docs`` is deduplicated with ``deduplicate_by_id``. Lines are ordered by ``doc_id`` and then by
    zero-based line number, so there are no ties. The earlier line may be in the same document, and
    may itself be removed. Words are compared verbatim, and long lines are not truncated. Lines with
    no words are always kept, so null and empty texts are unchanged. Empty input returns an empty
    DataFrame.

    ``report`` names an array column that lists each removed ``line`` with the ``match_doc_id`` and
    ``match_line`` of one earlier match. It overwrites any existing column of that name; all other
    columns pass through.
    """
    docs = deduplicate_by_id(docs)
    matches = later_matches(docs.select("doc_id", "text"), similarity)
    removed_col = unique_column_name(docs, "removed")
    removed_lines = F.sort_array(F.collect_list(F.struct("line", *_MATCH_KEY))).alias(
        removed_col
    )
    annotated = join_by_id(
        docs, materialize(matches.groupBy("doc_id").agg(removed_lines)), "left"
    )

    def drop_removed_lines(text_lines: Column) -> Column:
        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size(text_lines) - 1), F.col(removed_col)["line"]
        )
        return F.array_join(F.transform(kept_indices, lambda i: text_lines[i]), "\n")

    deduplicated_text = F.transform(F.array(lines("text")), drop_removed_lines)[0]
    text = F.when(F.col(removed_col).isNull(), F.col("text")).otherwise(
        deduplicated_text
    )
    report_cols = {report: F.coalesce(removed_col, F.array())} if report else {}
    return annotated.withColumns({"text": text, **report_cols}).drop(removed_col)


@stores_result
def later_matches(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Return each ``doc_id`` and ``line`` that matches an earlier line, with one such match.

    ``doc_id`` must be unique and non-null in ``docs``.
    """
    line_sets = _materialize_line_sets(docs, similarity).where(F.col("size") > 0)
    first_occurrence = F.min(F.struct(*_LINE_KEY)).alias("original")
    content_groups = line_sets.groupBy(*_CONTENT_KEY).agg(
        first_occurrence, F.count("*").alias("copies")
    )
    duplicate_groups = LookupTable.of(
        content_groups.where(F.col("copies") > 1).drop("copies"), _CONTENT_KEY
    )
    line_sets = duplicate_groups.join(line_sets, "left")
    is_duplicate = F.coalesce(F.col("original") < F.struct(*_LINE_KEY), F.lit(False))
    exact_matches = (
        line_sets.where(is_duplicate)
        .select(*_LINE_KEY, "original.*")
        .toDF(*_LINE_KEY, *_MATCH_KEY)
    )

    percent = similarity.percent
    postings = _prune_postings(_build_postings(line_sets.where(~is_duplicate)), percent)
    heads = postings.groupBy("key").agg(
        F.min(F.struct(*_POSTING_COLUMNS)).alias("head")
    )
    heads = LookupTable.of(_add_match_prefix(heads.select("key", "head.*")), ["key"])
    head_matches = _verify_candidates(docs, heads.join(postings), percent)

    unmatched = LookupTable(head_matches.select(*_LINE_KEY), _LINE_KEY).join(
        postings, "left_anti"
    )
    fallback_matches = _verify_candidates(
        docs, unmatched.join(_add_match_prefix(postings), "key"), percent
    )
    return exact_matches.union(head_matches).union(fallback_matches)


@stores_result
def _materialize_line_sets(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Materialize ``_build_line_sets``, tokenising once so counting and sorting share the hashes."""
    return _build_line_sets(materialize(_hash_lines(docs)), similarity)


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Return each line's key, with a ``digest`` and the ``hashes`` of its distinct words.

    Words are deduplicated on a 64-bit hash, which is then truncated to ``_HASH_BITS``.
    """
    line_words = F.split(normalise_whitespace("content", LINE_WHITE_SPACE), " ")
    distinct_hashes = F.array_distinct(
        F.transform(line_words, lambda word: F.xxhash64(word))
    )
    truncated_hashes = F.transform(
        "wide", lambda h: F.shiftright(h, 64 - _HASH_BITS).cast("int")
    )
    return (
        docs.select("doc_id", F.posexplode(lines("text")).alias("line", "content"))
        .select(
            *_LINE_KEY,
            F.array_remove(distinct_hashes, F.xxhash64(F.lit(""))).alias("wide"),
        )
        .select(
            *_LINE_KEY,
            F.xxhash64("wide").alias("digest"),
            truncated_hashes.alias("hashes"),
        )
    )


def _compute_frequency_levels(hashed_lines: DataFrame, num_buckets: int) -> DataFrame:
    """Return one row with an array of per-bucket offsets that convert word hashes to tokens."""
    occurrences = hashed_lines.select(F.explode("hashes").alias("hash"))
    occurrences = occurrences.select(
        F.col("hash").bitwiseAND(num_buckets - 1).alias("bucket")
    )
    counts = (
        occurrences.union(hashed_lines.sparkSession.range(num_buckets))
        .groupBy("bucket")
        .count()
    )
    packed_levels = F.sort_array(
        F.collect_list(F.col("bucket") * 128 + F.floor(2 * F.log2("count")))
    )
    levels = F.transform(
        packed_levels, lambda packed: F.shiftleft(packed % 128, _HASH_BITS) + 2**31
    )
    return counts.agg(levels.alias("levels"))


def _build_line_sets(hashed_lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return each line's key, digest, set size, parity bitmaps and prefix of rarest tokens."""
    num_buckets = 1 << similarity.rarity_bits
    levels = materialize(_compute_frequency_levels(hashed_lines, num_buckets)).scalar()

    def to_token(word_hash: Column) -> Column:
        return (
            F.coalesce(F.get("levels", word_hash.bitwiseAND(num_buckets - 1)), F.lit(0))
            + word_hash
        )

    size = F.size("hashes").cast("long")
    prefix_size = (size - F.ceil(size * similarity.percent / 100) + 1).cast("int")
    half_parity = _parity_bitmap(F.filter("hashes", lambda h: h < 0))
    return hashed_lines.withColumn("levels", levels).select(
        *_LINE_KEY,
        "digest",
        size.alias("size"),
        _parity_bitmap(F.col("hashes")).alias("parity"),
        F.when(size > _WORDS_PER_PARITY_BITMAP, half_parity).alias("half_parity"),
        F.slice(F.sort_array(F.transform("hashes", to_token)), 1, prefix_size).alias(
            "prefix"
        ),
    )


def _parity_bitmap(hashes: Column) -> Column:
    """Build a 64-bit bitmap in which each hash flips the bit indexed by its lowest six bits."""

    def flip_bit(bitmap: Column, word_hash: Column) -> Column:
        return bitmap.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), word_hash)
        )

    return F.aggregate(hashes, F.lit(0).cast("long"), flip_bit)


def _build_postings(line_sets: DataFrame) -> DataFrame:
    """Return one row per line and prefix token. ``rest`` counts the tokens from that one onwards."""
    key = F.col("token").alias("key")
    # Use a generator: Spark would push a join below a projection, and the two sides could then
    # not reuse one shuffle.
    generator = F.inline(
        F.array(F.struct((F.col("size") - F.col("at")).alias("rest"), key))
    )
    prefixes = line_sets.select("*", F.posexplode_outer("prefix").alias("at", "token"))
    return prefixes.select(*_POSTING_COLUMNS[:-1], generator)


def _prune_postings(postings: DataFrame, percent: int) -> DataFrame:
    """Drop postings that have no candidate match under the filters, and materialize the rest.

    Hot keys are not pruned, since a single task would have to hold their entire posting list.
    The smaller of two similar lines has the shared token early in its prefix, so late postings,
    whose words are more frequent, need not be compared with each other.
    """
    is_hot = F.shiftright("key", _HASH_BITS) >= _HOT_TOKEN_LEVEL
    is_early = _meets_threshold(F.col("rest"), 2 * F.col("size"), percent)
    early = postings.where(~is_hot & is_early)
    late = postings.where(~is_hot & ~is_early)
    candidate_dfs = (
        _semi_join_candidates(df, early.hint("merge"), percent) for df in (early, late)
    )
    retained = materialize(
        reduce(DataFrame.union, candidate_dfs, postings.where(is_hot))
    )
    late_candidates = broadcast_if_small(retained.where(~is_hot & ~is_early))
    return retained.union(
        materialize(_semi_join_candidates(early, late_candidates, percent))
    )


def _semi_join_candidates(
    postings: DataFrame, other_postings: DataFrame, percent: int
) -> DataFrame:
    """Keep postings that pass the filters against another line. A semi join avoids emitting pairs."""
    is_equal = {
        name: F.col(f"own.{name}") == F.col(f"match.{name}")
        for name in ("key", *_LINE_KEY)
    }
    is_different_line = ~(is_equal["doc_id"] & is_equal["line"])
    join_condition = (
        is_equal["key"] & _passes_filters(percent, "own.", "match.") & is_different_line
    )
    return postings.alias("own").join(
        other_postings.alias("match"), join_condition, "left_semi"
    )


def _add_match_prefix(postings: DataFrame) -> DataFrame:
    return postings.withColumnsRenamed(
        {name: f"match_{name}" for name in _POSTING_COLUMNS}
    )


def _meets_threshold(overlap: Column, size_sum: Column, percent: int) -> Column:
    """Check whether two lines with ``overlap`` shared words meet the Jaccard threshold."""
    return (100 + percent) * overlap >= percent * size_sum


def _passes_filters(
    percent: int, left_prefix: str = "", right_prefix: str = "match_"
) -> Column:
    """Check whether two lines can be similar, assuming the join token is the first they share.

    ``left_prefix`` and ``right_prefix`` are the column name prefixes of the two lines.
    """

    def column_pair(name: str) -> list[Column]:
        return [F.col(left_prefix + name), F.col(right_prefix + name)]

    left_size, right_size = column_pair("size")
    length_filter = 100 * F.least(left_size, right_size) >= percent * F.greatest(
        left_size, right_size
    )
    positional_filter = _meets_threshold(
        F.least(*column_pair("rest")), left_size + right_size, percent
    )
    parity_xor, half_xor = (
        a.bitwiseXOR(b) for a, b in map(column_pair, ("parity", "half_parity"))
    )
    split_distance = F.bit_count(half_xor) + F.bit_count(
        parity_xor.bitwiseXOR(half_xor)
    )

    def allows_distance(distance: Column) -> Column:
        return _meets_threshold(
            F.shiftright(left_size + right_size - distance, 1),
            left_size + right_size,
            percent,
        )

    # The parity filter rejects nearly all pairs, so it goes first and short-circuits the others.
    parity_filter = allows_distance(F.bit_count(parity_xor))
    return (
        parity_filter
        & length_filter
        & positional_filter
        & allows_distance(F.zeroifnull(split_distance))
    )


def _verify_candidates(
    docs: DataFrame, joined_postings: DataFrame, percent: int
) -> DataFrame:
    """Return each line's first earlier candidate whose exact similarity meets the threshold."""
    is_later = F.struct(*_LINE_KEY) > F.struct(
        *(F.col(f"match_{name}").alias(name) for name in _LINE_KEY)
    )
    candidates = joined_postings.where(_passes_filters(percent) & is_later)
    pairs = materialize(
        candidates.select(*_LINE_KEY, *_MATCH_KEY, "size", "match_size").distinct()
    )

    contents = materialize(
        _fetch_line_contents(
            docs, pairs.select(*_LINE_KEY).union(pairs.select(*_MATCH_KEY))
        )
    )
    pairs = LookupTable(contents, _LINE_KEY).join(pairs)
    pairs = LookupTable(contents.toDF(*_MATCH_KEY, "match_content"), _MATCH_KEY).join(
        pairs
    )
    overlap = F.size(F.array_intersect(words("content"), words("match_content"))).cast(
        "long"
    )
    first_match = F.min(F.struct(*_MATCH_KEY)).alias("first")
    verified = pairs.where(
        _meets_threshold(overlap, F.col("size") + F.col("match_size"), percent)
    )
    return materialize(
        verified.groupBy(*_LINE_KEY).agg(first_match).select(*_LINE_KEY, "first.*")
    )


def _fetch_line_contents(docs: DataFrame, line_keys: DataFrame) -> DataFrame:
    """Return the ``content`` of each distinct line in ``line_keys``."""
    lines_by_doc = materialize(
        line_keys.groupBy("doc_id").agg(F.collect_set("line").alias("wanted"))
    )
    split_docs = join_by_id(docs, lines_by_doc).withColumn(
        "parts", evaluate_once(lines("text"))
    )

    def to_line_struct(line: Column) -> Column:
        return F.struct(line.alias("line"), F.col("parts")[line].alias("content"))

    return split_docs.select("doc_id", F.inline(F.transform("wanted", to_line_struct)))
