-- uses: clean_observations
WITH before_cutoff AS (
    SELECT city, observed_at, true AS known, round(avg(temperature_c) OVER (
        PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
    ), 2) AS mean
    FROM dedup_earliest
    WHERE ingested_at IS NULL OR ingested_at < TIMESTAMP '2024-03-25'
)
SELECT
    n.city,
    n.observed_at,
    if(known, 'revised', 'inserted') AS change,
    temperature_c,
    mean AS old_rolling_avg_c,
    temp_rolling_avg_c AS new_rolling_avg_c
FROM clean_observations AS n LEFT JOIN before_cutoff AS o
    ON n.city IS NOT DISTINCT FROM o.city AND n.observed_at IS NOT DISTINCT FROM o.observed_at
WHERE known IS NULL OR mean IS DISTINCT FROM temp_rolling_avg_c
