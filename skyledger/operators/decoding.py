"""JSON encoding, decoding and validation of readings.

Shared by the batch and streaming jobs. A row's ``verdict`` is the first of these that applies:

``no_answer``, ``http_error``
    The weather service timed out, or returned an HTTP status of 400 or above.
``malformed``
    The text is not exactly one strict JSON object in valid UTF-8.
``missing_key``
    A required key is missing. Explicit nulls are allowed and extra keys are ignored.
``bad_time``
    The time is not a valid ISO 8601 timestamp string.
``bad_value``
    Another value has the wrong JSON type.
``ok``
    The row is valid. The reading columns are null for every other verdict.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions import strict_json
from skyledger.functions.columns import any_of, evaluate_once
from skyledger.functions.times import parse_timestamp
from skyledger.operators.layout import ensure_min_parallelism
from skyledger.schemas import MEASURE_COLUMNS, READING, SERVICE_VARIABLES, VALUE_COLUMNS

OK = "ok"
MALFORMED = "malformed"

_MESSAGE_PATHS = {name: name for name in READING.names}
_RESPONSE_PATHS = {
    name: f"current.{key}"
    for name, key in {"observed_at": "time", **SERVICE_VARIABLES}.items()
}
_CONVERTERS = {
    "city": strict_json.as_text,
    "observed_at": lambda value: parse_timestamp(strict_json.as_text(value)),
    **dict.fromkeys(MEASURE_COLUMNS, strict_json.as_number),
    "weather_code": strict_json.as_integer,
}


def is_ok() -> Column:
    """Return whether a decoded row contains a valid reading."""
    return F.col("verdict") == OK


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message's ``payload`` into ``verdict`` and the six reading columns."""
    return _decode_json_fields(
        messages, F.col("payload").cast("string"), _MESSAGE_PATHS
    ).drop("time_text")


def decode_responses(responses: DataFrame) -> DataFrame:
    """Decode each ``body`` into ``verdict``, the reading columns and the raw timestamp ``time_text``.

    The city comes from the request, because the response body does not include it.
    """
    status = F.col("http_status")
    failure = F.when(status.isNull(), "no_answer").when(status >= 400, "http_error")
    decoded = _decode_json_fields(
        responses, F.when(failure.isNull(), F.col("body")), _RESPONSE_PATHS
    )
    return decoded.withColumn("verdict", F.coalesce(failure, F.col("verdict")))


def with_payload_text(messages: DataFrame) -> DataFrame:
    """Add the ``decoded`` flag and, for payloads that are JSON objects of any schema, ``payload_text``."""
    text = F.col("payload").cast("string")
    parsed = (
        _parse_json(messages, text)
        .withColumnRenamed("_is_object", "decoded")
        .drop("_json")
    )
    return parsed.withColumn("payload_text", F.when(F.col("decoded"), text))


def encode_payload() -> Column:
    """Serialize a decoded response as a binary JSON message payload.

    Null fields are included because consumers reject messages with missing keys.
    """
    reading = F.struct("city", F.col("time_text").alias("observed_at"), *VALUE_COLUMNS)
    text = F.to_json(reading, {"ignoreNullFields": "false"})
    # Numbers that overflow a double are parsed as infinity, which Spark serializes as a string.
    infinity_pattern = (
        rf'(?<key>"(?:{"|".join(MEASURE_COLUMNS)})":)"(?<sign>-?)Infinity"'
    )
    return F.regexp_replace(text, infinity_pattern, "${key}${sign}1e999").cast("binary")


def _parse_json(df: DataFrame, text: Column) -> DataFrame:
    strict_json.allow_duplicate_keys(df.sparkSession)
    variant = evaluate_once(strict_json.parse_with_sentinel(text))
    parsed = ensure_min_parallelism(df).withColumn("_json", variant)
    return parsed.withColumn(
        "_is_object", strict_json.is_single_object(text, F.col("_json"))
    )


def _decode_json_fields(
    df: DataFrame, text: Column, paths: Mapping[str, str]
) -> DataFrame:
    """Extract and validate the JSON fields in ``text``. ``paths`` maps column names to JSON paths."""
    raw, typed = F.col("_found"), F.col("_typed")
    raw_fields = [
        strict_json.get_field(F.col("_json"), path).alias(name)
        for name, path in paths.items()
    ]
    typed_fields = [_CONVERTERS[name](raw[name]).alias(name) for name in paths]

    def is_invalid(name: str) -> Column:
        return typed[name].isNull() & ~F.is_variant_null(raw[name])

    verdict = (
        F.when(~F.col("_is_object"), MALFORMED)
        .when(any_of(raw[name].isNull() for name in paths), "missing_key")
        .when(is_invalid("observed_at"), "bad_time")
        .when(any_of(map(is_invalid, paths)), "bad_value")
        .otherwise(OK)
    )
    is_valid = is_ok()
    return (
        _parse_json(df, text)
        .withColumn("_found", evaluate_once(F.struct(*raw_fields)))
        .withColumn("_typed", evaluate_once(F.struct(*typed_fields)))
        .withColumn("verdict", evaluate_once(verdict))
        .select(
            *df.columns,
            "verdict",
            *(F.when(is_valid, typed[name]).alias(name) for name in paths),
            F.when(is_valid, raw["observed_at"].try_cast("string")).alias("time_text"),
        )
    )
