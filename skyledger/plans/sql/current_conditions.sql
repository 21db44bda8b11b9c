-- uses: clean_observations
SELECT
    locations.*,
    observed_at, temperature_c, humidity_pct, wind_speed_kmh, weather_description,
    temp_rolling_avg_c,
    CASE
        WHEN observed_at IS NULL THEN 'never'
        WHEN observed_at < TIMESTAMP '2024-04-01' - INTERVAL 3 HOUR THEN 'stale'
        ELSE 'fresh'
    END AS status
FROM locations LEFT JOIN (
    SELECT * FROM clean_observations QUALIFY observed_at = max(observed_at) OVER (PARTITION BY city)
) USING (city)
