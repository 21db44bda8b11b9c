-- uses: readings
WITH measured AS (
    SELECT city, epoch_us(observed_at) AS moment, temperature_c AS value
    FROM readings
    WHERE temperature_c IS NOT NULL
), targets AS (
    SELECT *, epoch_us(observed_at) + horizon * 3600000000 AS target
    FROM (SELECT *, unnest([1, 6, 24]) AS horizon FROM readings)
), nearest AS (
    SELECT targets.*, CASE
        WHEN target - earlier.moment <= least(later.moment - target, 1800000000) THEN earlier.value
        WHEN later.moment - target <= 1800000000 THEN later.value
    END AS label
    FROM targets
    ASOF LEFT JOIN measured AS earlier ON earlier.city = targets.city AND target >= earlier.moment
    ASOF LEFT JOIN measured AS later ON later.city = targets.city AND target <= later.moment
)
SELECT
    city,
    observed_at,
    temperature_c,
    max(label) FILTER (horizon = 1) AS temp_in_1h,
    max(label) FILTER (horizon = 6) AS temp_in_6h,
    max(label) FILTER (horizon = 24) AS temp_in_24h
FROM nearest
GROUP BY ALL
