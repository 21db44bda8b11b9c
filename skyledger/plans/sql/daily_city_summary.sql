-- uses: readings, weather_labels
WITH days AS (
    SELECT
        city,
        observed_at::DATE AS observed_date,
        count(*) AS readings,
        min(temperature_c) AS min_temp_c,
        max(temperature_c) AS max_temp_c,
        avg(temperature_c) AS mean_temp_c,
        avg(humidity_pct) AS mean_humidity_pct,
        max(wind_speed_kmh) AS max_wind_kmh,
        first(weather_code ORDER BY frequency DESC, weather_code DESC) AS prevailing_code
    FROM (
        SELECT
            *,
            count(weather_code) OVER (PARTITION BY city, observed_at::DATE, weather_code)
                AS frequency
        FROM readings
    )
    GROUP BY ALL
)
SELECT days.*, coalesce(label, 'Unknown') AS prevailing_description
FROM days LEFT JOIN weather_labels ON weather_code = prevailing_code
