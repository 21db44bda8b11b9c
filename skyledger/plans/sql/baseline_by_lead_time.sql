-- uses: readings
SELECT
    (lead_micros + 3599999999) // 3600000000 AS lead_hours,
    count(*) AS pairs,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    SELECT
        temperature_c - lead(temperature_c) OVER in_order AS error,
        lead(epoch_us(observed_at)) OVER in_order - epoch_us(observed_at) AS lead_micros
    FROM readings
    WINDOW in_order AS (PARTITION BY city ORDER BY observed_at)
)
WHERE error IS NOT NULL
GROUP BY lead_hours
