-- uses: readings
SELECT
    city,
    min(observed_at) AS run_start,
    max(observed_at) AS run_end,
    count(*) AS readings,
    temperature_c
FROM (
    SELECT
        *,
        row_number() OVER (PARTITION BY city ORDER BY observed_at)
            - row_number() OVER (PARTITION BY city, temperature_c ORDER BY observed_at) AS run
    FROM readings
)
WHERE temperature_c IS NOT NULL
GROUP BY city, temperature_c, run
HAVING count(*) >= 4 AND run_end >= run_start + INTERVAL 6 HOUR
