-- uses: topic_readings, weather_labels
SELECT
    city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_code,
    coalesce(label, 'Unknown') AS weather_description,
    published_at
FROM topic_readings LEFT JOIN weather_labels USING (weather_code)
QUALIFY observed_at = max(observed_at) OVER (PARTITION BY city)
