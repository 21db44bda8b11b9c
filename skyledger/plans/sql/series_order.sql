-- uses: clean_observations
SELECT
    row_number() OVER (ORDER BY city NULLS LAST, observed_at NULLS LAST) - 1 AS position,
    city, observed_at, temperature_c, humidity_pct, wind_speed_kmh, temp_rolling_avg_c
FROM clean_observations
