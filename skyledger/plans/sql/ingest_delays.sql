WITH delays AS (
    SELECT city, (epoch_us(min(ingested_at)) - epoch_us(observed_at)) / 1e6 AS delay
    FROM raw_observations
    WHERE city IS NOT NULL AND observed_at IS NOT NULL AND ingested_at IS NOT NULL
    GROUP BY city, observed_at
)
SELECT
    city,
    count(*) AS readings,
    count(*) FILTER (delay > 3600) AS late_readings,
    list(delay ORDER BY delay)[(count(*) + 1) // 2] AS median_delay_s,
    list(delay ORDER BY delay)[(19 * count(*) + 19) // 20] AS p95_delay_s,
    max(delay) AS max_delay_s
FROM delays
GROUP BY city
