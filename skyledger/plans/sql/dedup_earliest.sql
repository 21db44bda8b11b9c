SELECT * FROM raw_observations
QUALIFY row_number() OVER (
    PARTITION BY city, observed_at
    ORDER BY ingested_at NULLS FIRST, temperature_c NULLS FIRST, humidity_pct NULLS FIRST,
        wind_speed_kmh NULLS FIRST, weather_code NULLS FIRST
) = 1
