"""Generate a seeded dataset of edge cases.

It contains many nulls, NaNs, ties, duplicates, late-arriving rows, and unusual city names and
coordinates. All data is synthetic, including the corrupted messages and API responses.
"""

import math
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skyledger import schemas
from tests.builders import time_at, make_response_body, payload

LOCATIONS = [
    ("Busy", 10.0, 179.95),
    ("Across", 10.05, -179.9),
    ("Twin a", 10.1, 179.9),
    ("Twin b", 10.1, 179.9),
    ('Quay, "Old"', 10.3, 179.8),
    ("Ｚen", 9.8, -179.8),
    ("𝒜stral", 9.9, 179.99),
    ("Полюс", 89.95, 10.0),
    ("Pole", 89.95, -170.0),
    ("Éa", -0.1, -5.0),
    ("Silent", 10.02, 179.96),
]
UNLISTED_CITIES = [None, "", "  ", " busy ", "ПОЛЮС", "E\u0301a"]
BAD_PAYLOADS = [
    None,
    b"",
    b'{"city": "Bu',
    b'{"city": "\xff"}',
    b'{"city": "Busy", "temperature_c": 1.5}',
    payload(observed_at="2024-02-30T10:00"),
    payload(weather_code=3.0),
]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    _write(output_dir, "locations", schemas.LOCATION, LOCATIONS)
    _write(output_dir, "raw_observations", schemas.RAW, _generate_raw_rows(rng))
    _write(output_dir, "topic_messages", schemas.MESSAGE, _generate_messages(rng))
    _write(output_dir, "api_responses", schemas.RESPONSE, _responses(rng))
    _write(output_dir, "offset_commits", schemas.COMMIT, _generate_commits(rng))


def _write(
    output_dir: Path, table_name: str, schema: StructType, rows: list[tuple]
) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(schema))
    pq.write_table(table, output_dir / f"{table_name}.parquet")


def _random_city(rng: random.Random) -> str | None:
    if rng.random() < 0.35:
        return "Busy"
    return rng.choice([city for city, *_ in LOCATIONS[:-1]] * 4 + UNLISTED_CITIES)


def _random_hour(rng: random.Random, city: str | None, span: int) -> float | None:
    if rng.random() < 0.02:
        return rng.choice([None, -24 * 9, -24 * 5 - 0.5])
    steps_per_hour = 12 if city == "Busy" else rng.choice([1, 1, 1, 2])
    return rng.randrange(span * steps_per_hour) / steps_per_hour


def _random_measure(
    rng: random.Random, mean: float, finite: bool = False
) -> float | None:
    edge_values = [None, None, 99.9, -1.0] + (
        [] if finite else [math.nan, math.inf, -math.inf]
    )
    return (
        rng.choice(edge_values)
        if rng.random() < 0.08
        else round(rng.gauss(mean, 4), 1) + 0.0
    )


def _random_weather_code(rng: random.Random) -> int | None:
    return rng.choice([0, 0, 3, 4, 50, 51, 61, 61, 70, 99, 100, None])


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(1100):
        city = _random_city(rng)
        hour = _random_hour(rng, city, span=60)
        on_time_hour = (hour or 0) + rng.choice([0.1, 1, -1])
        late_hour = 24 * rng.choice([1, 15, 20, 21])
        load_hour = rng.choice([on_time_hour] * 6 + [late_hour] * 3 + [None])
        values = (
            *(_random_measure(rng, mean) for mean in (10, 90, 12)),
            _random_weather_code(rng),
        )
        rows += [(city, time_at(hour), *values, time_at(load_hour))] * rng.choice(
            [1] * 9 + [2]
        )
    stuck_sensor_rows = [
        ("Busy", time_at(70 + step / 8), 5.0, 50.0, 9.0, 61, time_at(90))
        for step in range(70)
    ]
    duplicate_key_rows = [
        ("Across", time_at(3), float(i % 7), 50.0, 9.0, 0, time_at(4))
        for i in range(150)
    ]
    pre_epoch_rows = [
        (
            "Pole",
            datetime(1969, 12, 31, 23, 59, 59, 999999),
            -20.0,
            50.0,
            9.0,
            71,
            time_at(0),
        )
    ]
    rows += stuck_sensor_rows + duplicate_key_rows + pre_epoch_rows
    rng.shuffle(rows)
    return rows


def _generate_messages(rng: random.Random) -> list[tuple]:
    rows, offsets = [], {0: 0, 1: 2**32, 7: 40}
    for i in range(500):
        city = _random_city(rng)
        hour = _random_hour(rng, city, span=30)
        message_payload = payload(
            city,
            hour,
            temperature_c=_random_measure(rng, 10, finite=True),
            wind_speed_kmh=_random_measure(rng, 12, finite=True),
            weather_code=_random_weather_code(rng),
        )
        partition = rng.choice([0, 0, 1, 7])
        if partition != 7 and i > 30 and rng.random() < 0.1:
            message_payload = rng.choice(BAD_PAYLOADS)
        offsets[partition] += rng.choice([1, 1, 3])
        publish_hour = max(hour or 0, 0) + rng.choice([0, 0.1, 1 / 6, 1, 1.5, 12])
        rows.append(
            (partition, offsets[partition], time_at(publish_hour), message_payload)
        )
    return rows


def _responses(rng: random.Random) -> list[tuple]:
    rows = []
    for response_id in range(300):
        city = _random_city(rng) or "Busy"
        hour = _random_hour(rng, city, span=30)
        valid_body = make_response_body(
            hour, temperature_2m=_random_measure(rng, 10, finite=True)
        )
        status_and_body = rng.choice(
            [(200, valid_body)] * 8
            + [
                (None, None),
                (503, valid_body),
                (200, "{"),
                (200, make_response_body(time="soon")),
            ]
        )
        received_at = time_at(max(hour or 0, 0) + rng.choice([0, 0, 0.1, 0.9]))
        rows.append(
            (
                response_id,
                rng.randrange(200),
                rng.randint(1, 3),
                city,
                received_at,
                *status_and_body,
            )
        )
    return rows


def _generate_commits(rng: random.Random) -> list[tuple]:
    committed_offsets = [
        ("loader", 0, 300),
        ("loader", 0, 120),
        ("loader", 1, 2**32 + 50),
    ]
    committed_offsets += [
        ("Loader", 7, 10**6),
        ("monitor", 7, 0),
        ("monitor", 0, 120),
        ("archive", 9, 5),
    ]
    committed_offsets += [("archive", 0, 10**6), ("archive", 1, 7)]
    return [
        (commit_id, *entry, time_at(rng.random()))
        for commit_id, entry in enumerate(committed_offsets)
    ]
