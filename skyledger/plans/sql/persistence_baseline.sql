-- uses: complete_rows, split_positional
SELECT
    'chronological' AS split_rule,
    count(*) AS test_rows,
    avg(abs(error)) AS mae,
    sqrt(avg(error * error)) AS rmse
FROM complete_rows
WHERE split = 'test'
UNION ALL
SELECT
    'positional',
    count(*),
    avg(abs(temperature_c - target_next_temp)),
    sqrt(avg(pow(temperature_c - target_next_temp, 2)))
FROM build_features JOIN split_positional USING (city, observed_at)
WHERE split = 'test' AND complete
