-- uses: readings
SELECT
    city,
    observed_at,
    count(temperature_c) OVER period AS temperatures,
    avg(temperature_c) OVER period AS mean_temp_c,
    min(temperature_c) OVER period AS min_temp_c,
    max(temperature_c) OVER period AS max_temp_c
FROM readings
WINDOW period AS (PARTITION BY city ORDER BY epoch_us(observed_at) RANGE 86399999999 PRECEDING)
