"""Weather reports: current conditions, daily summaries and anomalies."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.functions.codes import weather_label
from skyledger.functions.times import date_of, hours_interval, utc_now
from skyledger.operators.cleaning import has_reading_key, readings, temperatures
from skyledger.operators.keyed import get_latest_per_city, top_n_per_key
from skyledger.schemas import LOCATION, MEASURE_COLUMNS, READING_KEY

# Each ranking's measure, and the sign that makes its most extreme value sort first.
EXTREME_RANKINGS = {
    "hottest": ("temperature_c", -1),
    "coldest": ("temperature_c", 1),
    "windiest": ("wind_speed_kmh", -1),
}
QUANTILES = {"p05_c": 0.05, "p50_c": 0.5, "p95_c": 0.95}
# The relative rank error of an estimate is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def current_conditions(
    cleaned: DataFrame,
    locations: DataFrame,
    now: Column | None = None,
    stale_hours: int = 3,
) -> DataFrame:
    """Return each listed city's latest reading and status: ``fresh``, ``stale`` or ``never``."""
    age = (utc_now() if now is None else now) - F.col("observed_at")
    status = F.when(age.isNull(), "never").when(
        age > hours_interval(stale_hours), "stale"
    )
    return locations.join(
        get_latest_per_city(cleaned.where(has_reading_key())), "city", "left"
    ).select(
        *LOCATION.names,
        "observed_at",
        *MEASURE_COLUMNS,
        "weather_description",
        "temp_rolling_avg_c",
        status.otherwise("fresh").alias("status"),
    )


def daily_city_summary(raw: DataFrame) -> DataFrame:
    """Summarize temperature, humidity, peak wind and the most frequent code per city and day."""
    code = F.col("weather_code")
    per_code_df = (
        readings(raw)
        .rows.groupBy("city", date_of("observed_at").alias("observed_date"), code)
        .agg(
            F.count("*").alias("readings"),
            F.min("temperature_c").alias("min_temp_c"),
            F.max("temperature_c").alias("max_temp_c"),
            F.sum("temperature_c").alias("temp_sum"),
            F.count("temperature_c").alias("temp_count"),
            F.sum("humidity_pct").alias("humidity_sum"),
            F.count("humidity_pct").alias("humidity_count"),
            F.max("wind_speed_kmh").alias("max_wind_kmh"),
        )
    )
    most_frequent_code = F.max(F.when(code.isNotNull(), F.struct("readings", code)))[
        "weather_code"
    ]
    daily_df = per_code_df.groupBy("city", "observed_date").agg(
        F.sum("readings").alias("readings"),
        F.min("min_temp_c").alias("min_temp_c"),
        F.max("max_temp_c").alias("max_temp_c"),
        F.try_divide(F.sum("temp_sum"), F.sum("temp_count")).alias("mean_temp_c"),
        F.try_divide(F.sum("humidity_sum"), F.sum("humidity_count")).alias(
            "mean_humidity_pct"
        ),
        F.max("max_wind_kmh").alias("max_wind_kmh"),
        most_frequent_code.alias("prevailing_code"),
    )
    return daily_df.withColumn(
        "prevailing_description", weather_label("prevailing_code")
    )


def daily_extreme_cities(raw: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's hottest, coldest and windiest cities, with when each extreme first occurred."""

    def build_extreme_agg(measure: str, sign: int) -> Column:
        value = F.col(measure)
        entry = F.struct(
            (sign * value).alias("score"), "observed_at", value.alias("extreme_value")
        )
        return F.min(F.when(value.isNotNull(), entry))

    extremes_df = (
        readings(raw)
        .rows.groupBy("city", date_of("observed_at").alias("observed_date"))
        .agg(
            *(
                build_extreme_agg(*rule).alias(category)
                for category, rule in EXTREME_RANKINGS.items()
            )
        )
        .unpivot(["city", "observed_date"], list(EXTREME_RANKINGS), "category", "entry")
        .where(F.col("entry").isNotNull())
        .select("observed_date", "category", "city", "entry.*")
    )
    ranked_df = top_n_per_key(
        extremes_df, ["observed_date", "category"], ["score", "city"], top_n, "rank"
    )
    return ranked_df.select(
        "observed_date", "category", "rank", "city", "extreme_value", "observed_at"
    )


def temperature_anomalies(raw: DataFrame, min_samples: int = 10) -> DataFrame:
    """Compute each temperature's z-score against its city's mean for that hour of day."""
    series = temperatures(raw)
    value = F.col("temperature_c")
    baseline_aggs = {
        "peers": F.count("*"),
        "normal_c": F.avg(value),
        "spread": F.stddev_samp(value),
        "least": F.min(value),
        "greatest": F.max(value),
    }
    hourly_series = series.having(series.rows.withColumn("hour", F.hour("observed_at")))
    has_valid_baseline = (F.col("peers") >= min_samples) & (
        F.col("least") < F.col("greatest")
    )
    z_score = F.when(
        has_valid_baseline, F.try_divide(value - F.col("normal_c"), F.col("spread"))
    )
    return hourly_series.with_totals(baseline_aggs, within=["hour"]).rows.select(
        *READING_KEY, value, "peers", "normal_c", z_score.alias("z_score")
    )


def condition_transitions(raw: DataFrame) -> DataFrame:
    """Compute transition counts and shares between the conditions of consecutive city readings."""

    def add_next_code(df: DataFrame, city_window: WindowSpec) -> DataFrame:
        next_code = F.lead(F.struct("weather_code")).over(
            city_window.orderBy("observed_at")
        )
        return df.withColumn("next", next_code)

    pairs_df = (
        readings(raw)
        .with_neighbours(add_next_code, reach=1)
        .rows.where(F.col("next").isNotNull())
    )
    counts_df = pairs_df.groupBy(
        weather_label().alias("from_description"),
        weather_label("next.weather_code").alias("to_description"),
    ).agg(F.count("*").alias("transitions"))
    outgoing_total = F.sum("transitions").over(Window.partitionBy("from_description"))
    return counts_df.withColumn("share", F.col("transitions") / outgoing_total)


def approx_city_quantiles(raw: DataFrame) -> DataFrame:
    """Estimate each city's p05, median and p95 temperature using mergeable quantile sketches."""
    estimates = F.percentile_approx(
        "temperature_c", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        temperatures(raw)
        .rows.groupBy("city")
        .agg(
            F.count("*").alias("temperatures"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
