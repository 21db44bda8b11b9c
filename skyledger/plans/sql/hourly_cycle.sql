-- uses: sound_messages, flatten_response, weather_labels
WITH kept AS (
    SELECT * FROM (
        SELECT * FROM raw_observations
        UNION ALL
        SELECT * EXCLUDE (partition_id, msg_offset) FROM sound_messages
        UNION ALL
        SELECT flat.* EXCLUDE (response_id), received_at
        FROM flatten_response AS flat JOIN api_responses USING (response_id)
    )
    QUALIFY row_number() OVER (
        PARTITION BY city, observed_at
        ORDER BY ingested_at NULLS FIRST, temperature_c NULLS FIRST, humidity_pct NULLS FIRST,
            wind_speed_kmh NULLS FIRST, weather_code NULLS FIRST
    ) = 1
)
SELECT
    kept.*,
    coalesce(label, 'Unknown') AS weather_description,
    round(avg(temperature_c) OVER (
        PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
    ), 2) AS temp_rolling_avg_c
FROM kept LEFT JOIN weather_labels USING (weather_code)
