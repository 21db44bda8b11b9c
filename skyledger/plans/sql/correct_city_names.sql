-- uses: unlisted_city_names, clean_observations
WITH kept AS (
    SELECT * FROM (
        SELECT loaded.* REPLACE (coalesce(suggested_city, loaded.city) AS city)
        FROM raw_observations AS loaded LEFT JOIN unlisted_city_names USING (city)
    )
    QUALIFY row_number() OVER (
        PARTITION BY city, observed_at
        ORDER BY ingested_at NULLS FIRST, temperature_c NULLS FIRST, humidity_pct NULLS FIRST,
            wind_speed_kmh NULLS FIRST, weather_code NULLS FIRST
    ) = 1
), merged AS (
    SELECT
        kept.*,
        coalesce(label, 'Unknown') AS weather_description,
        round(avg(temperature_c) OVER (
            PARTITION BY city ORDER BY observed_at NULLS FIRST ROWS 2 PRECEDING
        ), 2) AS temp_rolling_avg_c
    FROM kept LEFT JOIN weather_labels USING (weather_code)
)
SELECT n.*, CASE
    WHEN o.weather_description IS NULL THEN 'inserted'
    WHEN (n.temperature_c, n.humidity_pct, n.wind_speed_kmh, n.weather_code, n.ingested_at)
        IS DISTINCT FROM
        (o.temperature_c, o.humidity_pct, o.wind_speed_kmh, o.weather_code, o.ingested_at)
        THEN 'replaced'
    WHEN n.temp_rolling_avg_c IS DISTINCT FROM o.temp_rolling_avg_c THEN 'revised'
    ELSE 'unchanged'
END AS change
FROM merged AS n LEFT JOIN clean_observations AS o
    ON n.city IS NOT DISTINCT FROM o.city AND n.observed_at IS NOT DISTINCT FROM o.observed_at
