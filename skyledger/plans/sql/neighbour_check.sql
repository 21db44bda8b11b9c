-- uses: readings, city_distances
WITH hourly AS (
    SELECT city, date_trunc('hour', observed_at) AS hour_start, avg(temperature_c) AS value
    FROM readings
    WHERE temperature_c IS NOT NULL
    GROUP BY ALL
), nearest AS (
    SELECT city, other
    FROM city_distances
    WHERE city <> other AND metres <= 50000
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY metres, other) <= 5
), theirs AS MATERIALIZED (
    SELECT nearest.city, hour_start, value FROM nearest JOIN hourly ON hourly.city = other
)
SELECT
    own.city,
    own.hour_start,
    own.value AS city_temp_c,
    count(*)::INTEGER AS neighbours,
    median(theirs.value) AS neighbour_median_c,
    round(abs(own.value - median(theirs.value)), 4) > 8 AS suspect
FROM hourly AS own JOIN theirs USING (city, hour_start)
GROUP BY own.city, own.hour_start, own.value
HAVING count(*) >= 2
