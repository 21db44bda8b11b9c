-- uses: checked_texts
SELECT
    response_id,
    city,
    CASE
        WHEN http_status IS NULL THEN 'no_answer'
        WHEN http_status >= 400 THEN 'http_error'
        ELSE verdict
    END AS verdict,
    CASE WHEN http_status < 400 THEN reading.observed_at END AS observed_at
FROM api_responses JOIN checked_texts ON kind = 'response' AND id = response_id
