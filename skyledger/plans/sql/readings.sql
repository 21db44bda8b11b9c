-- uses: dedup_earliest
SELECT * REPLACE (
    CASE WHEN isfinite(temperature_c) THEN temperature_c END AS temperature_c,
    CASE WHEN isfinite(humidity_pct) THEN humidity_pct END AS humidity_pct,
    CASE WHEN isfinite(wind_speed_kmh) THEN wind_speed_kmh END AS wind_speed_kmh
)
FROM dedup_earliest
WHERE city IS NOT NULL AND observed_at IS NOT NULL
