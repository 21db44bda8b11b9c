-- uses: topic_readings
SELECT
    city,
    count(*) AS readings,
    count(error) AS pairs,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    SELECT
        city,
        temperature_c - lead(temperature_c) OVER (PARTITION BY city ORDER BY observed_at) AS error
    FROM topic_readings
)
GROUP BY city
