-- uses: readings, weather_labels
SELECT
    from_description,
    to_description,
    count(*) AS transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY from_description) AS share
FROM (
    SELECT
        coalesce(label, 'Unknown') AS from_description,
        lead(from_description) OVER (PARTITION BY city ORDER BY observed_at) AS to_description
    FROM readings LEFT JOIN weather_labels USING (weather_code)
)
WHERE to_description IS NOT NULL
GROUP BY from_description, to_description
