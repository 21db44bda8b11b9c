-- uses: complete_rows
WITH cells AS (
    SELECT
        split,
        unnest([
            'temperature_c', 'humidity_pct', 'wind_speed_kmh', 'temp_rolling_avg_c',
            'target_next_temp'
        ]) AS column_name,
        unnest([
            temperature_c, humidity_pct, wind_speed_kmh, temp_rolling_avg_c, target_next_temp
        ]) AS x
    FROM complete_rows
), shares AS (
    SELECT
        *,
        count(*) FILTER (split = 'train') OVER up_to
            / nullif(count(*) FILTER (split = 'train') OVER whole, 0) AS train_share,
        count(*) FILTER (split = 'test') OVER up_to
            / nullif(count(*) FILTER (split = 'test') OVER whole, 0) AS test_share
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY x)
)
SELECT
    column_name,
    avg(x) FILTER (split = 'train') AS train_mean,
    avg(x) FILTER (split = 'test') AS test_mean,
    max(abs(train_share - test_share)) AS distance
FROM shares
GROUP BY column_name
