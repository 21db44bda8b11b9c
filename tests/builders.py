"""Builders for small test inputs."""

import json
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.sources.tables import create_local_df

START = datetime(2024, 3, 10)


def time_at(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` hours after ``START``."""
    return None if hours is None else START + timedelta(hours=hours)


def make_raw_row(
    city: str | None,
    hour: float | None,
    temperature: float | None,
    load_hour: float | None = 0,
    weather_code: int | None = 0,
) -> tuple:
    return (
        city,
        time_at(hour),
        temperature,
        50.0,
        10.0,
        weather_code,
        time_at(load_hour),
    )


def make_raw_df(spark: SparkSession, *rows: tuple) -> DataFrame:
    """Build a raw DataFrame from tuples of ``make_raw_row`` arguments."""
    return create_local_df(spark, [make_raw_row(*row) for row in rows], schemas.RAW)


def payload(
    city: str | None = "Aster", hour: float | None = 0, **overrides: object
) -> bytes:
    reading = {
        "city": city,
        "observed_at": None if hour is None else time_at(hour).isoformat(),
        "temperature_c": 10.0,
        "humidity_pct": 50,
        "wind_speed_kmh": 10.0,
        "weather_code": 0,
    }
    return json.dumps(reading | overrides).encode()


def make_message_df(
    spark: SparkSession,
    *payloads: bytes | None,
    first_offset: int = 0,
    partition: int = 0,
    published: float = 0,
) -> DataFrame:
    rows = [
        (partition, offset, time_at(published), content)
        for offset, content in enumerate(payloads, first_offset)
    ]
    return create_local_df(spark, rows, schemas.MESSAGE)


def make_response_body(hour: float | None = 0, **overrides: object) -> str:
    current = {
        "time": None if hour is None else time_at(hour).isoformat(),
        "temperature_2m": 10.0,
        "relative_humidity_2m": 50,
        "wind_speed_10m": 10.0,
        "weather_code": 0,
    }
    return json.dumps({"current": current | overrides})


def make_response_df(
    spark: SparkSession, *responses: tuple, city: str = "Aster"
) -> DataFrame:
    """Build a response DataFrame with one row per ``(status, body)`` pair."""
    rows = [
        (index, index, 1, city, time_at(1), *response)
        for index, response in enumerate(responses)
    ]
    return create_local_df(spark, rows, schemas.RESPONSE)
