-- uses: first_messages, weather_labels
SELECT
    city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_code,
    published_at AS ingested_at,
    coalesce(label, 'Unknown') AS weather_description,
    round(avg(temperature_c) OVER (
        PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
    ), 2) AS temp_rolling_avg_c
FROM first_messages LEFT JOIN weather_labels USING (weather_code)
