"""Running error of the naive persistence forecast, the baseline a live model has to beat."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skyledger.jobs.ingest import ValidatedBatch
from skyledger.operators.cleaning import TOPIC_ORDER
from skyledger.operators.lookup import LookupTable
from skyledger.operators.series import KeyedSeries
from skyledger.schemas import DATE, DOUBLE, LONG, STRING, build_schema
from skyledger.streaming.views import HISTORY, BatchView, keyed_arrivals, remember

CITY_DAY_KEY = ["city", "observed_date"]

DAY_ERRORS_SCHEMA = build_schema(
    city=STRING,
    observed_date=DATE,
    readings=LONG,
    pairs=LONG,
    absolute_error=DOUBLE,
    squared_error=DOUBLE,
    first_temp_c=DOUBLE,
    last_temp_c=DOUBLE,
)
CITY_ERRORS_SCHEMA = build_schema(
    city=STRING, readings=LONG, pairs=LONG, mae=DOUBLE, rmse=DOUBLE
)


class BaselineError(BatchView):
    """Per-city MAE and RMSE of predicting that the next temperature equals the current one.

    Errors are pre-aggregated by city and day, so a late reading only recomputes its own day. Pairs
    that cross a day boundary are added when the daily rows of the batch's cities are rolled up.
    """

    def __init__(self, spark: SparkSession, folder: str, buckets: int = 8) -> None:
        super().__init__(spark, folder)
        self.history = self.day_table("history", HISTORY)
        self.days = self.city_table("days", DAY_ERRORS_SCHEMA, CITY_DAY_KEY, buckets)
        self.table = self.city_table("errors", CITY_ERRORS_SCHEMA, ["city"], buckets)

    def update(self, batch: ValidatedBatch, batch_id: int) -> None:
        new_messages = keyed_arrivals(batch)
        self.days.upsert(
            _aggregate_daily_errors(remember(self.history, new_messages, CITY_DAY_KEY))
        )
        cities = LookupTable.of_keys(new_messages, ["city"])
        buckets = self.days.base.partitions_of(cities.rows)
        self.table.upsert(
            _aggregate_city_errors(self.days.read(buckets, cities.matching))
        )

    def read(self) -> DataFrame:
        return self.table.read()


def _aggregate_daily_errors(messages: DataFrame) -> DataFrame:
    def add_error(df: DataFrame, day_window: WindowSpec) -> DataFrame:
        next_temp = F.lead("temperature_c").over(day_window.orderBy("observed_at"))
        return df.withColumn("error", F.col("temperature_c") - next_temp)

    readings = KeyedSeries.of(messages).first_copies(TOPIC_ORDER)
    errors = readings.with_neighbours(add_error, reach=1, within=["observed_date"]).rows
    return errors.groupBy(*CITY_DAY_KEY).agg(
        F.count("*").alias("readings"),
        F.count("error").alias("pairs"),
        F.zeroifnull(F.sum(F.abs("error"))).alias("absolute_error"),
        F.zeroifnull(F.sum(F.col("error") ** 2)).alias("squared_error"),
        F.min_by("temperature_c", "observed_at").alias("first_temp_c"),
        F.max_by("temperature_c", "observed_at").alias("last_temp_c"),
    )


def _aggregate_city_errors(daily_errors: DataFrame) -> DataFrame:
    city_window = Window.partitionBy("city").orderBy("observed_date")
    with_boundary_error = daily_errors.withColumn(
        "link", F.col("last_temp_c") - F.lead("first_temp_c").over(city_window)
    )
    boundary_error = F.zeroifnull("link")
    pair_count = F.sum("pairs") + F.count("link")
    return with_boundary_error.groupBy("city").agg(
        F.sum("readings").alias("readings"),
        pair_count.alias("pairs"),
        F.try_divide(
            F.sum(F.col("absolute_error") + F.abs(boundary_error)), pair_count
        ).alias("mae"),
        F.sqrt(
            F.try_divide(F.sum(F.col("squared_error") + boundary_error**2), pair_count)
        ).alias("rmse"),
    )
