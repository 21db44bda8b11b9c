-- uses: split_chronological
SELECT *, temperature_c - target_next_temp AS error
FROM build_features JOIN split_chronological USING (city, observed_at)
WHERE complete
