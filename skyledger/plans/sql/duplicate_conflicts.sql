SELECT
    city,
    observed_at,
    count(*) AS copies,
    count(DISTINCT (temperature_c, humidity_pct, wind_speed_kmh, weather_code)) AS versions,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at,
    min(temperature_c) FILTER (isfinite(temperature_c)) AS min_temperature_c,
    max(temperature_c) FILTER (isfinite(temperature_c)) AS max_temperature_c,
    first(temperature_c ORDER BY ingested_at NULLS FIRST, temperature_c NULLS FIRST)
        AS kept_temperature_c
FROM raw_observations
GROUP BY city, observed_at
HAVING copies > 1
