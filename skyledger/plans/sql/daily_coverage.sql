-- uses: readings
SELECT
    listed.city,
    observed_date,
    count(observed_at) AS readings,
    count(DISTINCT hour(observed_at))::INTEGER AS hours_covered,
    count(DISTINCT hour(observed_at)) FILTER (temperature_c IS NOT NULL)::INTEGER
        AS hours_with_temperature
FROM (
    SELECT city, unnest((SELECT list(DISTINCT observed_at::DATE) FROM readings)) AS observed_date
    FROM locations
) AS listed LEFT JOIN readings ON readings.city = listed.city AND observed_at::DATE = observed_date
GROUP BY ALL
