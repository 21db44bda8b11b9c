-- uses: readings
SELECT
    city,
    observed_at,
    temperature_c,
    count(*) OVER same_hour AS peers,
    avg(temperature_c) OVER same_hour AS normal_c,
    CASE
        WHEN peers >= 10 AND min(temperature_c) OVER same_hour < max(temperature_c) OVER same_hour
        THEN (temperature_c - normal_c) / stddev_samp(temperature_c) OVER same_hour
    END AS z_score
FROM readings
WHERE temperature_c IS NOT NULL
WINDOW same_hour AS (PARTITION BY city, hour(observed_at))
