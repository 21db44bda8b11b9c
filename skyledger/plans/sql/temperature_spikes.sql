-- uses: readings
SELECT
    city,
    observed_at,
    temperature_c,
    lag(temperature_c) OVER in_order AS previous_c,
    lead(temperature_c) OVER in_order AS next_c
FROM readings
WHERE temperature_c IS NOT NULL
WINDOW in_order AS (PARTITION BY city ORDER BY observed_at)
QUALIFY lag(observed_at) OVER in_order >= observed_at - INTERVAL 3 HOUR
    AND lead(observed_at) OVER in_order <= observed_at + INTERVAL 3 HOUR
    AND (
        round(temperature_c - previous_c, 2) > 8 AND round(temperature_c - next_c, 2) > 8
        OR round(previous_c - temperature_c, 2) > 8 AND round(next_c - temperature_c, 2) > 8
    )
