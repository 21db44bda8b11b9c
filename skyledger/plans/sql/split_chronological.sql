-- uses: build_features
SELECT
    city,
    observed_at,
    row_number() OVER (ORDER BY observed_at NULLS LAST, city) - 1 AS position,
    if(position < count(*) OVER () * 4 // 5, 'train', 'test') AS split,
    temperature_c + humidity_pct + wind_speed_kmh + temp_rolling_avg_c + hour_sin + hour_cos
        IS NOT NULL AS complete
FROM build_features
