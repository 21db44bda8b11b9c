-- uses: readings
SELECT *, date_diff('hour', date_trunc('hour', gap_start), date_trunc('hour', gap_end)) - 1
    AS missed_hours
FROM (
    SELECT
        city,
        observed_at AS gap_start,
        lead(observed_at) OVER (PARTITION BY city ORDER BY observed_at) AS gap_end
    FROM readings
)
WHERE missed_hours > 0
