-- uses: topic_readings
SELECT
    city,
    date_trunc('hour', observed_at) - to_hours(back) AS window_start,
    count(*) AS readings,
    avg(temperature_c) AS mean_temp_c,
    min(temperature_c) AS min_temp_c,
    max(temperature_c) AS max_temp_c,
    max(wind_speed_kmh) AS max_wind_kmh
FROM (SELECT *, unnest([0, 1, 2]) AS back FROM topic_readings)
GROUP BY ALL
