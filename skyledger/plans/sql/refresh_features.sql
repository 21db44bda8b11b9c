-- uses: build_features
WITH before_cutoff AS (
    SELECT
        city,
        observed_at,
        round(avg(temperature_c) OVER (
            PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
        ), 2) AS mean,
        lead(temperature_c) OVER (PARTITION BY city ORDER BY observed_at NULLS LAST) AS label
    FROM dedup_earliest
    WHERE ingested_at IS NULL OR ingested_at < TIMESTAMP '2024-03-29'
    QUALIFY isfinite(label)
)
SELECT n.*, CASE
    WHEN label IS NULL THEN 'inserted'
    WHEN label <> target_next_temp
        OR if(isfinite(mean), mean, NULL) IS DISTINCT FROM temp_rolling_avg_c THEN 'updated'
    ELSE 'unchanged'
END AS change
FROM build_features AS n LEFT JOIN before_cutoff AS o
    ON n.city = o.city AND n.observed_at IS NOT DISTINCT FROM o.observed_at
