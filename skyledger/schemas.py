"""Schemas of all tables and messages. All timestamps are timezone-naive and represent UTC."""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIME = TimestampNTZType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in columns.items()]
    )


READING_KEY = ("city", "observed_at")
MEASURE_COLUMNS = ("temperature_c", "humidity_pct", "wind_speed_kmh")
VALUE_COLUMNS = (*MEASURE_COLUMNS, "weather_code")

READING = build_schema(
    city=STRING,
    observed_at=TIME,
    temperature_c=DOUBLE,
    humidity_pct=DOUBLE,
    wind_speed_kmh=DOUBLE,
    weather_code=INT,
)
MESSAGE_POSITION = build_schema(partition_id=LONG, msg_offset=LONG)

RAW = build_schema(READING, ingested_at=TIME)
# A raw table may also record each row's lineage; partition and offset are null for direct loads.
RAW_WITH_LINEAGE = build_schema(RAW, MESSAGE_POSITION, route=STRING)
DIRECT_ROUTE, TOPIC_ROUTE = "direct", "topic"

CLEANED = build_schema(RAW, weather_description=STRING, temp_rolling_avg_c=DOUBLE)

FEATURE_COLUMNS = (*MEASURE_COLUMNS, "temp_rolling_avg_c", "hour_sin", "hour_cos")
LABEL_COLUMN = "target_next_temp"
LABELLED = build_schema(
    city=STRING,
    observed_at=TIME,
    **dict.fromkeys((*FEATURE_COLUMNS, LABEL_COLUMN), DOUBLE)
)

LOCATION = build_schema(city=STRING, latitude=DOUBLE, longitude=DOUBLE)
RESPONSE = build_schema(
    response_id=LONG,
    fetch_id=LONG,
    attempt=INT,
    city=STRING,
    received_at=TIME,
    http_status=INT,
    body=STRING,
)
SERVICE_RESPONSE = build_schema(
    answer_id=LONG,
    latitude=DOUBLE,
    longitude=DOUBLE,
    attempt=INT,
    delay_ms=INT,
    http_status=INT,
    body=STRING,
)
# Maps each value column to its field under ``current`` in the weather service's response body.
SERVICE_VARIABLES = {
    "temperature_c": "temperature_2m",
    "humidity_pct": "relative_humidity_2m",
    "wind_speed_kmh": "wind_speed_10m",
    "weather_code": "weather_code",
}

MESSAGE = build_schema(MESSAGE_POSITION, published_at=TIME, payload=BINARY)
COMMIT = build_schema(
    commit_id=LONG,
    consumer_group=STRING,
    partition_id=LONG,
    next_offset=LONG,
    committed_at=TIME,
)

REJECTED_RESPONSE = build_schema(RESPONSE, verdict=STRING)
REJECTED_MESSAGE = build_schema(MESSAGE, verdict=STRING)
