-- uses: weather_labels
SELECT weather_code, coalesce(label, 'Unknown') AS weather_description, count(*) AS row_count
FROM raw_observations LEFT JOIN weather_labels USING (weather_code)
GROUP BY ALL
