-- uses: dedup_earliest, topic_readings
WITH sides AS (
    SELECT
        observed_at::DATE AS observed_date,
        r.city IS NOT NULL AS in_raw,
        t.city IS NOT NULL AS in_topic,
        (r.temperature_c, r.humidity_pct, r.wind_speed_kmh, r.weather_code) IS NOT DISTINCT FROM
            (t.temperature_c, t.humidity_pct, t.wind_speed_kmh, t.weather_code) AS same
    FROM dedup_earliest AS r FULL JOIN topic_readings AS t USING (city, observed_at)
    WHERE city IS NOT NULL AND observed_at IS NOT NULL
)
SELECT
    observed_date,
    count(*) FILTER (in_raw AND in_topic AND same) AS matching,
    count(*) FILTER (in_raw AND in_topic AND NOT same) AS differing,
    count(*) FILTER (NOT in_raw) AS topic_only,
    count(*) FILTER (NOT in_topic) AS raw_only
FROM sides
GROUP BY observed_date
