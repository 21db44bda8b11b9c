-- uses: clean_observations
WITH before_cutoff AS (
    SELECT city, observed_at, true AS known, round(avg(temperature_c) OVER (
        PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
    ), 2) AS mean
    FROM dedup_earliest
    WHERE ingested_at IS NULL OR ingested_at < TIMESTAMP '2024-03-31'
)
SELECT
    n.observed_at::DATE AS observed_date,
    count(*) AS row_count,
    count(*) FILTER (known IS NULL) AS inserted_rows,
    count(*) FILTER (known AND mean IS DISTINCT FROM temp_rolling_avg_c) AS revised_rows,
    inserted_rows + revised_rows > 0 AS rewritten
FROM clean_observations AS n LEFT JOIN before_cutoff AS o
    ON n.city IS NOT DISTINCT FROM o.city AND n.observed_at IS NOT DISTINCT FROM o.observed_at
GROUP BY observed_date
