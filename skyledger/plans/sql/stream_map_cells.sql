-- uses: topic_readings
SELECT
    (floor(latitude / 5) * 5)::INTEGER AS cell_lat,
    (floor(longitude / 5) * 5)::INTEGER AS cell_lon,
    date_trunc('hour', observed_at) AS hour_start,
    count(*) AS readings,
    count(DISTINCT city) AS cities,
    count(*) FILTER (weather_code BETWEEN 51 AND 99) AS wet_readings,
    avg(temperature_c) AS mean_temp_c
FROM topic_readings LEFT JOIN locations USING (city)
GROUP BY ALL
