-- uses: dedup_earliest, weather_labels
SELECT
    kept.*,
    coalesce(label, 'Unknown') AS weather_description,
    round(avg(temperature_c) OVER (
        PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
    ), 2) AS temp_rolling_avg_c
FROM dedup_earliest AS kept LEFT JOIN weather_labels USING (weather_code)
