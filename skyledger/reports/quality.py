"""Data profiling and quality checks for the raw table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.codes import WEATHER_LABELS, weather_label
from skyledger.functions.columns import any_of
from skyledger.functions.measures import finite_or_null
from skyledger.functions.times import date_of
from skyledger.operators.cleaning import has_reading_key
from skyledger.operators.keyed import join_on_key
from skyledger.operators.sieve import BloomFilter
from skyledger.schemas import MEASURE_COLUMNS, RAW, READING_KEY, VALUE_COLUMNS

# The physically plausible minimum and maximum of each measure.
VALID_RANGES = {
    "temperature_c": (-90.0, 60.0),
    "humidity_pct": (0.0, 100.0),
    "wind_speed_kmh": (0.0, float("inf")),
}
# Sketches of 2**15 hashes are exact up to that cardinality, with about 0.6% error above it.
HLL_LG_CONFIG_K = 15


def raw_preview(raw: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return a few arbitrary rows with the table's ``total_rows``, to verify it is readable."""
    return raw.limit(num_rows).withColumn("total_rows", raw.agg(F.count("*")).scalar())


def weather_code_counts(raw: DataFrame) -> DataFrame:
    """Return each weather code in the raw table with its label and row count."""
    counts_df = raw.groupBy("weather_code").agg(F.count("*").alias("row_count"))
    return counts_df.select(
        "weather_code", weather_label().alias("weather_description"), "row_count"
    )


def quality_by_day(raw: DataFrame) -> DataFrame:
    """Count missing keys, missing measures and invalid values per ingest date.

    A row may fail more than one check.
    """
    has_missing_measure = any_of(
        F.col(name).isNull() | F.isnan(name) for name in MEASURE_COLUMNS
    )
    violations = {
        "no_city": F.col("city").isNull() | (F.trim("city") == ""),
        "no_time": F.col("observed_at").isNull(),
        "missing_measure": has_missing_measure | F.col("weather_code").isNull(),
        "out_of_range": any_of(
            ~F.col(name).between(*bounds) & ~F.isnan(name)
            for name, bounds in VALID_RANGES.items()
        ),
        "unknown_code": ~F.col("weather_code").isin(list(WEATHER_LABELS)),
        "from_future": F.col("observed_at") > F.col("ingested_at"),
    }
    return raw.groupBy(date_of("ingested_at").alias("ingest_date")).agg(
        F.count("*").alias("row_count"),
        *(F.count_if(condition).alias(name) for name, condition in violations.items()),
    )


def content_by_day(raw: DataFrame) -> DataFrame:
    """Return the row count, distinct row count and observation time range per ingest date.

    A row with a unique hash is distinct, so only candidate duplicates are shuffled and compared
    in full.
    """
    ingest_date = date_of("ingested_at").alias("ingest_date")
    hashed_df = raw.withColumn("digest", F.xxhash64(*RAW.names))
    duplicate_hashes_df = hashed_df.groupBy("digest").count().where("count > 1")
    candidates_df = (
        BloomFilter(duplicate_hashes_df, ["digest"])
        .passed(hashed_df)
        .groupBy(*RAW.names)
        .count()
    )
    duplicate_counts_df = candidates_df.groupBy(ingest_date).agg(
        F.sum(F.col("count") - 1).alias("repeats")
    )
    daily_df = raw.groupBy(ingest_date).agg(
        F.count("*").alias("row_count"),
        F.min("observed_at").alias("first_observed_at"),
        F.max("observed_at").alias("last_observed_at"),
    )
    return join_on_key(daily_df, duplicate_counts_df, ["ingest_date"], "left").select(
        "ingest_date",
        "row_count",
        (F.col("row_count") - F.zeroifnull("repeats")).alias("distinct_rows"),
        "first_observed_at",
        "last_observed_at",
    )


def duplicate_conflicts(raw: DataFrame) -> DataFrame:
    """Report duplicated readings, how their values differ, and which one deduplication keeps."""
    versions_df = raw.groupBy(*READING_KEY, *VALUE_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.min("ingested_at").alias("first"),
        F.max("ingested_at").alias("last"),
        F.every(F.col("ingested_at").isNotNull()).alias("all_stamped"),
    )
    # A duplicate with a null ingestion time sorts first.
    earliest = F.when(F.col("all_stamped"), F.col("first"))
    return (
        versions_df.groupBy(*READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.count("*").alias("versions"),
            F.min("first").alias("first_ingested_at"),
            F.max("last").alias("last_ingested_at"),
            F.min(finite_or_null("temperature_c")).alias("min_temperature_c"),
            F.max(finite_or_null("temperature_c")).alias("max_temperature_c"),
            F.min(F.struct(earliest, "temperature_c"))["temperature_c"].alias(
                "kept_temperature_c"
            ),
        )
        .where(F.col("copies") > 1)
    )


def unlisted_city_names(raw: DataFrame, locations: DataFrame) -> DataFrame:
    """Find city names missing from ``locations`` and suggest a match by normalized name.

    Cleaning matches names exactly, so each of these silently becomes a separate series.
    """
    normalized_city = F.lower(F.trim("city"))
    suggestions_df = locations.groupBy(normalized_city.alias("folded")).agg(
        F.min("city").alias("suggested_city")
    )
    return (
        raw.where(F.col("city").isNotNull())
        .groupBy("city")
        .agg(
            F.count("*").alias("row_count"),
            F.max("observed_at").alias("last_observed_at"),
        )
        .join(locations, "city", "left_anti")
        .join(suggestions_df, normalized_city == F.col("folded"), "left")
        .drop("folded")
    )


def approx_distinct_counts(raw: DataFrame) -> DataFrame:
    """Estimate distinct cities and readings per ingest date, per week and overall.

    Row counts are exact. Theta sketches are built once per day, then merged for the weekly and
    overall estimates.
    """
    valid_df = raw.where(has_reading_key() & F.col("ingested_at").isNotNull())
    daily_df = valid_df.groupBy(date_of("ingested_at").alias("day")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(F.xxhash64("city"), HLL_LG_CONFIG_K).alias("cities"),
        F.theta_sketch_agg(F.xxhash64(*READING_KEY), HLL_LG_CONFIG_K).alias("readings"),
    )
    periods_df = daily_df.withColumn(
        "monday", F.date_sub("day", F.weekday("day"))
    ).selectExpr(
        "*",
        "stack(3, 'day', day, 'week', monday, 'all', NULL) AS (period, period_start)",
    )
    return periods_df.groupBy("period", "period_start").agg(
        F.sum("row_count").alias("row_count"),
        *(
            F.theta_sketch_estimate(F.theta_union_agg(name, HLL_LG_CONFIG_K)).alias(
                name
            )
            for name in ("cities", "readings")
        ),
    )
