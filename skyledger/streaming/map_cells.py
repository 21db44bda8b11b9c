"""Hourly grid cell aggregates for a live weather map."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.codes import is_precipitation
from skyledger.jobs.ingest import ValidatedBatch
from skyledger.operators.cleaning import deduplicate_messages
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import DOUBLE, INT, LONG, TIME, build_schema
from skyledger.streaming.views import HISTORY, BatchView, keyed_arrivals, remember

CELL_DEGREES = 5
CELL_HOUR_KEY = ["cell_lat", "cell_lon", "hour_start"]

CELL_SCHEMA = build_schema(
    cell_lat=INT,
    cell_lon=INT,
    hour_start=TIME,
    readings=LONG,
    cities=LONG,
    wet_readings=LONG,
    mean_temp_c=DOUBLE,
)


class MapCells(BatchView):
    """Hourly weather per five-degree cell. Unknown cities share a cell with null coordinates."""

    def __init__(self, spark: SparkSession, folder: str, locations: DataFrame) -> None:
        super().__init__(spark, folder)
        cells = locations.select(
            "city",
            _cell_lower_bound("latitude").alias("cell_lat"),
            _cell_lower_bound("longitude").alias("cell_lon"),
        )
        self.cells = LookupTable(cells, ["city"])
        self.history = self.day_table(
            "history", build_schema(HISTORY, cell_lat=INT, cell_lon=INT)
        )
        self.table = self.keyed_table("cells", CELL_SCHEMA, CELL_HOUR_KEY)

    def update(self, batch: ValidatedBatch, batch_id: int) -> None:
        with_cells = self.cells.join(keyed_arrivals(batch), "left")
        readings = deduplicate_messages(
            remember(self.history, with_cells, CELL_HOUR_KEY)
        )
        summaries = readings.groupBy(*CELL_HOUR_KEY).agg(
            F.count("*").alias("readings"),
            F.count_distinct("city").alias("cities"),
            F.count_if(is_precipitation()).alias("wet_readings"),
            F.avg("temperature_c").alias("mean_temp_c"),
        )
        self.table.upsert(summaries)

    def read(self) -> DataFrame:
        return self.table.read()


def _cell_lower_bound(coordinate_col: str) -> Column:
    return (F.floor(F.floor(coordinate_col) / CELL_DEGREES) * CELL_DEGREES).cast("int")
