"""HTTP client for the weather service. Requests are sent from the executors."""

import http.client
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import utc_now
from skyledger.operators.keyed import first_per_key
from skyledger.operators.lookup import LookupTable
from skyledger.schemas import INT, SERVICE_VARIABLES, STRING, TIME, build_schema

# Takes a URL and a timeout in seconds and returns (status, body). Raises OSError on no response.
Transport = Callable[[str, float], tuple[int, str]]

_RESPONSE_ARROW_SCHEMA = pa.schema(
    {"received_at": pa.timestamp("us"), "http_status": pa.int32(), "body": pa.string()}
)


def http_get(url: str, timeout_s: float) -> tuple[int, str]:
    """Send a GET request (the default transport). HTTP error statuses are returned, not raised."""
    try:
        response = urllib.request.urlopen(url, timeout=timeout_s)
    except urllib.error.HTTPError as http_error:
        response = http_error
    with response:
        return response.status, response.read().decode("utf-8", errors="replace")


@dataclass(frozen=True)
class WeatherService:
    """Weather service client, limited to ``tasks * calls_per_task`` concurrent requests."""

    url: str
    transport: Transport = http_get
    timeout_s: float = 10.0
    retries: int = 5
    retry_pause_s: float = 60.0
    tasks: int = 8
    calls_per_task: int = 8

    def request_url(self, latitude: float, longitude: float) -> str:
        """Build the request URL for the current conditions at a location, in UTC."""
        query = urllib.parse.urlencode(
            {
                "latitude": latitude,
                "longitude": longitude,
                "current": ",".join(SERVICE_VARIABLES.values()),
                "timezone": "UTC",
            }
        )
        return f"{self.url}{'&' if '?' in self.url else '?'}{query}"

    def ask(self, locations: DataFrame) -> DataFrame:
        """Send one request per row and add ``received_at``, ``http_status`` and ``body``.

        Status and body are null if no response was received. Every evaluation sends the requests
        again, so materialize the result before using it.
        """

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with ThreadPoolExecutor(self.calls_per_task) as pool:
                for batch in batches:
                    coordinates = (
                        batch["latitude"].to_pylist(),
                        batch["longitude"].to_pylist(),
                    )
                    results = pool.map(self._call, *coordinates)
                    responses = pa.RecordBatch.from_pylist(
                        list(results), _RESPONSE_ARROW_SCHEMA
                    )
                    column_names = batch.schema.names + _RESPONSE_ARROW_SCHEMA.names
                    yield pa.record_batch(
                        batch.columns + responses.columns, column_names
                    )

        schema = build_schema(
            locations.schema, received_at=TIME, http_status=INT, body=STRING
        )
        return locations.repartition(self.tasks, "city").mapInArrow(
            fetch_batches, schema
        )

    def _call(self, latitude: float, longitude: float) -> dict:
        try:
            status, body = self.transport(
                self.request_url(latitude, longitude), self.timeout_s
            )
        except (OSError, http.client.HTTPException):
            status, body = None, None
        now = datetime.now(UTC).replace(tzinfo=None)
        return {"received_at": now, "http_status": status, "body": body}


class RecordedService:
    """Replays recorded responses to simulate a fetch and its retries offline.

    ``responses`` has the columns of ``schemas.SERVICE_RESPONSE``. If a request was recorded more
    than once, the first recording is used. A request gets no response if it has no recording or
    its recorded delay exceeds the timeout.
    """

    retries = WeatherService.retries
    retry_pause_s = 0.0

    def __init__(
        self, responses: DataFrame, timeout_s: float = WeatherService.timeout_s
    ) -> None:
        join_keys = ["latitude", "longitude", "attempt"]
        deduplicated_df = first_per_key(responses, join_keys, ["answer_id"])
        within_timeout_df = deduplicated_df.where(F.col("delay_ms") <= 1000 * timeout_s)
        self._answers = LookupTable.of(
            within_timeout_df.select(*join_keys, "http_status", "body"), join_keys
        )

    def ask(self, locations: DataFrame) -> DataFrame:
        """Add ``received_at``, ``http_status`` and ``body`` for each row's ``attempt``."""
        return self._answers.join(
            locations.withColumn("received_at", utc_now()), "left"
        )
