"""Tests for decoding and validating messages and API responses. Corrupt payloads are synthetic."""

import json
import math
import re
from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from skyledger.operators.decoding import (
    decode_messages,
    decode_responses,
    encode_payload,
    is_ok,
    with_payload_text,
)
from skyledger.schemas import MEASURE_COLUMNS, READING
from tests.builders import (
    time_at,
    make_response_body,
    make_message_df,
    payload,
    make_response_df,
)
from tests.comparison import assert_same_rows, get_physical_plan

VALID_PAYLOAD = payload()


def make_payload_with_suffix(suffix: str) -> bytes:
    """Return the valid payload with extra JSON members appended."""
    return VALID_PAYLOAD[:-1] + b", " + suffix.encode() + b"}"


PAYLOADS_BY_VERDICT = {
    "ok": [
        VALID_PAYLOAD,
        b" \n" + VALID_PAYLOAD + b"\t\r\n",
        payload(None, None, temperature_c=None, weather_code=None),
        payload(' "Ö" 東京 ', extra={"city": 1}),
        payload(observed_at="2024-03-10 02:30"),
        payload(observed_at="2024-02-29T23:59:59.999999Z"),
        payload(observed_at="1969-12-31T10:00-05:30"),
        payload(weather_code=-(2**31), humidity_pct=10**30),
        make_payload_with_suffix('"temperature_c": 1.25e1, "note": {"a": 1, "a": 2}'),
        make_payload_with_suffix('"weather_code": "x", "weather_code": 61'),
        make_payload_with_suffix('"c\\u0069ty": "Escaped"'),
    ],
    "malformed": [
        None,
        b"",
        b"null",
        b"rain",
        VALID_PAYLOAD[:-1],
        VALID_PAYLOAD + b"x",
        VALID_PAYLOAD + b"]",
        VALID_PAYLOAD + b",1]",
        VALID_PAYLOAD + VALID_PAYLOAD,
        VALID_PAYLOAD + b"," + VALID_PAYLOAD,
        b"[" + VALID_PAYLOAD + b"]",
        b"\xef\xbb\xbf" + VALID_PAYLOAD,
        json.dumps(VALID_PAYLOAD.decode()).encode(),
        VALID_PAYLOAD.replace(b'"', b"'"),
        VALID_PAYLOAD.replace(b"Aster", b"\xc3\x28"),
        VALID_PAYLOAD.replace(b"Aster", b"A\tster"),
        make_payload_with_suffix(""),
        make_payload_with_suffix('"temperature_c": NaN'),
        make_payload_with_suffix('"extra": 01'),
    ],
    "missing_key": [
        b"{}",
        b'{"city": "Aster", "temperature_c": 30.5}',
        VALID_PAYLOAD.replace(b'"city"', b'"CITY"'),
        b'{"reading": ' + VALID_PAYLOAD + b"}",
    ],
    "bad_time": [
        payload(observed_at=timestamp, weather_code="also bad")
        for timestamp in (
            "",
            "2024-03-10",
            "2023-02-29T10:00",
            "2024-03-10T24:00",
            "2024-03-10T10:00:60",
            "2024-03-10T10:00:00.1234567",
            "2024-03-10T10:00\n",
            "2024-3-10T10:00",
            "２０２４-03-10T10:00",
            1711929600,
        )
    ],
    "bad_value": [
        payload(7),
        payload(temperature_c="17.4"),
        payload(humidity_pct=True),
        payload(wind_speed_kmh=[1]),
        payload(weather_code=3.0),
        payload(weather_code=2**31),
        make_payload_with_suffix('"weather_code": 1e1'),
    ],
}


def decode_with_stdlib(content: bytes | None) -> tuple:
    """Return the expected verdict and reading fields, using the standard library's JSON parser."""

    def reject_constant(constant: str) -> None:
        raise ValueError(constant)

    null_fields = (None,) * len(READING)
    try:
        parsed = json.loads((content or b"").decode(), parse_constant=reject_constant)
    except ValueError:
        parsed = None
    if not isinstance(parsed, dict):
        return "malformed", *null_fields
    if not parsed.keys() >= set(READING.names):
        return "missing_key", *null_fields

    city = parsed["city"]
    timestamp = parsed["observed_at"]
    code = parsed["weather_code"]
    if timestamp is not None:
        pattern = (
            r"(\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,6})?)?)(Z|[+-]\d\d:\d\d)?"
        )
        try:
            timestamp = datetime.fromisoformat(
                re.fullmatch(pattern, timestamp, re.ASCII)[1]
            )
        except (TypeError, ValueError):
            return "bad_time", *null_fields
    measures = [parsed[name] for name in MEASURE_COLUMNS]
    if not (
        isinstance(city, str | None)
        and all(value is None or type(value) in (int, float) for value in measures)
        and (code is None or type(code) is int and -(2**31) <= code < 2**31)
    ):
        return "bad_value", *null_fields
    return (
        "ok",
        city,
        timestamp,
        *(None if value is None else float(value) for value in measures),
        code,
    )


def assert_matches_stdlib_decoder(spark, payloads):
    decoded_df = decode_messages(make_message_df(spark, *payloads))
    expected = [
        (offset, *decode_with_stdlib(content))
        for offset, content in enumerate(payloads)
    ]
    assert_same_rows(
        decoded_df.select("msg_offset", "verdict", *READING.names),
        expected,
        tolerance=0,
    )


def test_decode_messages_assigns_expected_verdicts(spark):
    for verdict, payloads in PAYLOADS_BY_VERDICT.items():
        assert {decode_with_stdlib(content)[0] for content in payloads} == {verdict}
    assert_matches_stdlib_decoder(
        spark,
        [content for payloads in PAYLOADS_BY_VERDICT.values() for content in payloads],
    )


def test_single_byte_mutations_match_stdlib_decoder(spark):
    edits = [b"", *(bytes([byte]) for byte in b'0-.e"\\,:{}[] \n\x00\xff')]
    spans = [
        (start, start + width)
        for start in range(len(VALID_PAYLOAD) + 1)
        for width in (0, 1)
    ]
    mutations = {
        VALID_PAYLOAD[:start] + edit + VALID_PAYLOAD[end:]
        for start, end in spans
        for edit in edits
    }
    assert_matches_stdlib_decoder(spark, sorted(mutations))


def test_decode_responses_assigns_expected_verdicts(spark):
    current = json.dumps(json.loads(make_response_body())["current"])
    cases = [
        (None, make_response_body(), "no_answer"),
        (400, make_response_body(), "http_error"),
        (399, make_response_body(), "ok"),
        (200, None, "malformed"),
        (200, make_response_body() + "}", "malformed"),
        (200, '{"current": null}', "missing_key"),
        (200, json.dumps({"current": current}), "missing_key"),
        (200, f'{{"current_units": {current}}}', "missing_key"),
        (200, f'{{"current": {current}, "current": 1}}', "missing_key"),
        (200, f'{{"current": 1, "current": {current}}}', "ok"),
        (200, make_response_body(time="pending"), "bad_time"),
        (200, make_response_body(weather_code=2.5), "bad_value"),
    ]
    decoded_df = decode_responses(
        make_response_df(spark, *(case[:2] for case in cases))
    )
    expected = [
        (response_id, "Aster", verdict, time_at(0) if verdict == "ok" else None)
        for response_id, (_, _, verdict) in enumerate(cases)
    ]
    assert_same_rows(
        decoded_df.select("response_id", "city", "verdict", "observed_at"), expected
    )


def test_payload_text_is_set_for_any_json_object(spark):
    result_df = with_payload_text(
        make_message_df(spark, b' {"a": "\\u00e9"}\n', b"[1]", None)
    )
    expected = [(True, ' {"a": "\\u00e9"}\n'), (False, None), (False, None)]
    assert_same_rows(result_df.select("decoded", "payload_text"), expected)


def test_filtering_on_verdict_parses_json_once(small):
    plan = get_physical_plan(decode_messages(small.messages()).where(is_ok()))
    assert plan.count("parseJson") == 1


def test_double_overflow_is_encoded_as_json_number(spark):
    body = make_response_body(temperature_2m=1.5, wind_speed_10m=-1.5).replace(
        "1.5", "1e400"
    )
    readings_df = decode_responses(
        make_response_df(spark, (200, body), city="Infinity")
    )
    decoded_df = decode_messages(readings_df.select(encode_payload().alias("payload")))
    assert_same_rows(
        decoded_df.select("city", *MEASURE_COLUMNS),
        [("Infinity", math.inf, 50.0, -math.inf)],
    )


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    city=st.text(),
    values=st.lists(
        st.none() | st.floats(allow_nan=False, allow_infinity=False), min_size=20
    ),
)
def test_readings_round_trip_through_message_payload(spark, city, values):
    responses = [
        (200, make_response_body(hour, temperature_2m=value))
        for hour, value in enumerate(values)
    ]
    readings_df = decode_responses(make_response_df(spark, *responses, city=city))
    decoded_df = decode_messages(readings_df.select(encode_payload().alias("payload")))
    expected = [("ok", city, time_at(hour), value) for hour, value in enumerate(values)]
    columns = "verdict", "city", "observed_at", "temperature_c"
    assert_same_rows(decoded_df.select(*columns), expected, tolerance=0)
