-- uses: complete_rows
SELECT
    dimension,
    group_value,
    count(*) AS test_rows,
    avg(error) AS bias,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM (
    SELECT
        error,
        unnest(['all', 'city', 'hour', 'weather']) AS dimension,
        unnest(['all', city, strftime(observed_at, '%H'), weather_description]) AS group_value
    FROM complete_rows JOIN clean_observations USING (city, observed_at)
    WHERE split = 'test'
)
GROUP BY dimension, group_value
