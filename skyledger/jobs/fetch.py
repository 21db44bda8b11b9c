"""Batch job that fetches the current weather for every location."""

import logging
import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.times import truncate_to_hour, utc_now
from skyledger.operators.decoding import decode_responses, is_ok
from skyledger.operators.ranking import add_global_row_number
from skyledger.schemas import LOCATION
from skyledger.sources.scratch import materialize, scratch_scope
from skyledger.sources.tables import ParquetTable
from skyledger.sources.weather_service import RecordedService, WeatherService

log = logging.getLogger(__name__)


@scratch_scope()
def fetch_current(
    locations: DataFrame,
    service: WeatherService | RecordedService,
    responses: ParquetTable,
    since: Column | None = None,
) -> int:
    """Fetch each location's weather, store every response, and return how many locations failed.

    Locations with a valid response received at or after ``since`` (by default, the start of the
    current hour) are skipped, so an interrupted run is safe to repeat.

    Retries run in rounds. Each round's responses are stored before validation, and the next round
    retries only the locations that failed. Executors never sleep, and recomputing a downstream
    stage never repeats a request.
    """
    stored = responses.create().read()
    is_recent = F.col("received_at") >= (
        truncate_to_hour(utc_now()) if since is None else since
    )
    fetched_cities = (
        decode_responses(stored.where(is_recent))
        .where(is_ok())
        .select("city")
        .distinct()
    )
    to_fetch, total = add_global_row_number(
        locations.join(fetched_cities, "city", "left_anti"), ["city"]
    )

    max_ids = stored.agg(F.max("fetch_id"), F.max("response_id")).first()
    first_fetch_id, first_response_id = (
        0 if max_id is None else max_id + 1 for max_id in max_ids
    )

    pending = to_fetch.select(*LOCATION.names, "position")
    remaining = total
    for attempt in range(1, service.retries + 2):
        if not remaining:
            break
        if attempt > 1:
            time.sleep(service.retry_pause_s)
        new_responses = materialize(
            service.ask(pending.withColumn("attempt", F.lit(attempt)))
        )
        id_columns = {
            "fetch_id": F.col("position") + first_fetch_id,
            "response_id": F.col("position")
            + first_response_id
            + (attempt - 1) * total,
        }
        responses.append(new_responses.withColumns(id_columns))
        pending = (
            decode_responses(new_responses).where(~is_ok()).select(*pending.columns)
        )
        remaining = pending.count()
        log.info(
            "attempt %d left %d of %d locations unanswered", attempt, remaining, total
        )
    return remaining
