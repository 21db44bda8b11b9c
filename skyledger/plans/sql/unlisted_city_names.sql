SELECT city, count(*) AS row_count, max(observed_at) AS last_observed_at, (
    SELECT min(listed.city)
    FROM locations AS listed
    WHERE lower(trim(listed.city, ' ')) = lower(trim(raw.city, ' '))
) AS suggested_city
FROM raw_observations AS raw
WHERE city IS NOT NULL AND city NOT IN (SELECT city FROM locations)
GROUP BY city
