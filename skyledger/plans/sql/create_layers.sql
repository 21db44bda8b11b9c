SELECT
    unnest([
        'city', 'observed_at', 'temperature_c', 'humidity_pct', 'wind_speed_kmh', 'weather_code',
        'ingested_at'
    ]) AS column_name,
    unnest([1, 2, 3, 4, 5, 6, 7]) AS position,
    unnest([
        'string', 'timestamp_ntz', 'double', 'double', 'double', 'int', 'timestamp_ntz'
    ]) AS column_type,
    count(*) AS row_count,
    count(*) - unnest([
        count(city), count(observed_at), count(temperature_c), count(humidity_pct),
        count(wind_speed_kmh), count(weather_code), count(ingested_at)
    ]) AS null_count
FROM raw_observations
