-- uses: clean_observations
SELECT
    city,
    observed_at,
    CASE WHEN isfinite(temperature_c) THEN temperature_c END AS temperature_c,
    CASE WHEN isfinite(humidity_pct) THEN humidity_pct END AS humidity_pct,
    CASE WHEN isfinite(wind_speed_kmh) THEN wind_speed_kmh END AS wind_speed_kmh,
    CASE WHEN isfinite(temp_rolling_avg_c) THEN temp_rolling_avg_c END AS temp_rolling_avg_c,
    sin(2 * pi() * hour(observed_at) / 24) AS hour_sin,
    cos(2 * pi() * hour(observed_at) / 24) AS hour_cos,
    lead(temperature_c) OVER (PARTITION BY city ORDER BY observed_at NULLS LAST) AS target_next_temp
FROM clean_observations
WHERE city IS NOT NULL
QUALIFY isfinite(target_next_temp)
