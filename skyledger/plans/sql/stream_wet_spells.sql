-- uses: topic_readings
WITH wet AS (
    SELECT *, lag(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS previous_at
    FROM topic_readings
    WHERE weather_code BETWEEN 51 AND 99
), numbered AS (
    SELECT *, count(*) FILTER (observed_at > previous_at + INTERVAL 90 MINUTE) OVER (
        PARTITION BY city ORDER BY observed_at
    ) AS spell
    FROM wet
)
SELECT
    city,
    min(observed_at) AS spell_start,
    max(observed_at) AS spell_end,
    count(*) AS readings,
    max(weather_code) AS worst_code,
    max(wind_speed_kmh) AS max_wind_kmh
FROM numbered
GROUP BY city, spell
