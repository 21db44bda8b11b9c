-- Messages and answers are checked alike. DuckDB's parser also takes NaN and trailing commas and
-- keeps a repeated key's first value, so such texts are tested against Python's parser instead.
WITH texts AS (
    SELECT 'message' AS kind, partition_id AS id, msg_offset, try(decode(payload)) AS text
    FROM topic_messages
    UNION ALL
    SELECT 'response', response_id, NULL, body FROM api_responses
), objects AS (
    SELECT *, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text END AS doc
    FROM texts
), fields AS (
    SELECT
        kind, id, msg_offset, doc,
        if(kind = 'message', doc -> '$.city', 'null'::JSON) AS city,
        if(kind = 'message', doc -> '$.observed_at', doc -> '$.current.time') AS moment,
        if(kind = 'message', doc -> '$.temperature_c', doc -> '$.current.temperature_2m') AS temp,
        if(kind = 'message', doc -> '$.humidity_pct', doc -> '$.current.relative_humidity_2m')
            AS hum,
        if(kind = 'message', doc -> '$.wind_speed_kmh', doc -> '$.current.wind_speed_10m') AS wind,
        if(kind = 'message', doc -> '$.weather_code', doc -> '$.current.weather_code') AS code
    FROM objects
), timed AS (
    SELECT *, try_cast(regexp_extract(
        moment ->> '$',
        '^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,6})?)?)(Z|[+-]\d\d:\d\d)?$', 1
    ) AS TIMESTAMP) AS observed_at
    FROM fields
), judged AS (
    SELECT *, CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN list_count([city, moment, temp, hum, wind, code]) < 6 THEN 'missing_key'
        WHEN json_type(moment) <> 'NULL' AND observed_at IS NULL THEN 'bad_time'
        WHEN json_type(city) NOT IN ('NULL', 'VARCHAR')
            OR NOT list_has_all(
                ['NULL', 'BIGINT', 'UBIGINT', 'DOUBLE'],
                [json_type(temp), json_type(hum), json_type(wind)]
            )
            OR json_type(code) NOT IN ('NULL', 'BIGINT', 'UBIGINT')
            OR json_type(code) <> 'NULL' AND try_cast(code AS INTEGER) IS NULL THEN 'bad_value'
        ELSE 'ok'
    END AS verdict
    FROM timed
)
SELECT kind, id, msg_offset, doc, verdict, CASE WHEN verdict = 'ok' THEN {
    'city': city ->> '$',
    'observed_at': observed_at,
    'temperature_c': try_cast(temp AS DOUBLE),
    'humidity_pct': try_cast(hum AS DOUBLE),
    'wind_speed_kmh': try_cast(wind AS DOUBLE),
    'weather_code': try_cast(code AS INTEGER)
} END AS reading
FROM judged
