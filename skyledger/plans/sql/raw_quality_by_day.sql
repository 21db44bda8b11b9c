-- uses: weather_labels
SELECT
    ingested_at::DATE AS ingest_date,
    count(*) AS row_count,
    count(*) FILTER (city IS NULL OR trim(city, ' ') = '') AS no_city,
    count(*) FILTER (observed_at IS NULL) AS no_time,
    count(*) FILTER (
        coalesce(isnan(temperature_c) OR isnan(humidity_pct) OR isnan(wind_speed_kmh), true)
        OR weather_code IS NULL
    ) AS missing_measure,
    count(*) FILTER (
        temperature_c NOT BETWEEN -90 AND 60 AND NOT isnan(temperature_c)
        OR humidity_pct NOT BETWEEN 0 AND 100 AND NOT isnan(humidity_pct)
        OR wind_speed_kmh < 0
    ) AS out_of_range,
    count(weather_code) FILTER (label IS NULL) AS unknown_code,
    count(*) FILTER (observed_at > ingested_at) AS from_future
FROM raw_observations LEFT JOIN weather_labels USING (weather_code)
GROUP BY ingest_date
