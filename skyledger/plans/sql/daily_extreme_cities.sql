-- uses: readings
WITH entries AS (
    SELECT
        observed_at::DATE AS observed_date,
        city,
        observed_at,
        unnest(['hottest', 'coldest', 'windiest']) AS category,
        unnest([temperature_c, temperature_c, wind_speed_kmh]) AS extreme_value,
        unnest([-temperature_c, temperature_c, -wind_speed_kmh]) AS score
    FROM readings
), per_city AS (
    SELECT * FROM entries
    WHERE score IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY observed_date, category, city ORDER BY score, observed_at
    ) = 1
)
SELECT
    observed_date,
    category,
    row_number() OVER (PARTITION BY observed_date, category ORDER BY score, city)::INTEGER AS rank,
    city,
    extreme_value,
    observed_at
FROM per_city
QUALIFY rank <= 10
