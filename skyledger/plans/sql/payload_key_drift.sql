-- uses: tail_topic
WITH objects AS (
    SELECT
        published_at::DATE AS published_date,
        json_keys(payload_text) AS found,
        ['city', 'observed_at', 'temperature_c', 'humidity_pct', 'wind_speed_kmh', 'weather_code']
            AS required
    FROM tail_topic JOIN topic_messages USING (partition_id, msg_offset)
    WHERE decoded
)
SELECT
    published_date,
    if(list_contains(required, key_name), 'missing', 'unexpected') AS drift,
    key_name,
    count(*) AS messages
FROM (SELECT *, unnest(list_distinct(found || required)) AS key_name FROM objects)
WHERE list_contains(found, key_name) <> list_contains(required, key_name)
GROUP BY ALL
