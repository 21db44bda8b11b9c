-- uses: clean_observations
SELECT * FROM clean_observations ORDER BY city NULLS FIRST, observed_at NULLS FIRST LIMIT 10
