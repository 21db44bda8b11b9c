-- uses: readings
WITH steps AS (
    SELECT
        city,
        observed_at AS start_at,
        temperature_c AS start_c,
        lead(observed_at) OVER in_order AS end_at,
        lead(temperature_c) OVER in_order AS end_c
    FROM readings
    WHERE temperature_c IS NOT NULL
    WINDOW in_order AS (PARTITION BY city ORDER BY observed_at)
), bridges AS (
    SELECT *, unnest(range(date_trunc('hour', start_at), end_at, INTERVAL 1 HOUR)) AS grid_at
    FROM steps
    WHERE end_at <= start_at + INTERVAL 6 HOUR
)
SELECT city, start_at AS grid_at, start_c AS temperature_c, false AS interpolated
FROM steps
WHERE start_at = date_trunc('hour', start_at)
UNION ALL
SELECT
    city,
    grid_at,
    start_c + (end_c - start_c) * epoch_us(grid_at - start_at) / epoch_us(end_at - start_at),
    true
FROM bridges
WHERE grid_at > start_at
