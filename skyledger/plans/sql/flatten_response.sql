-- uses: checked_texts
SELECT response_id, city, reading.* EXCLUDE (city)
FROM api_responses JOIN checked_texts ON kind = 'response' AND id = response_id
WHERE http_status < 400 AND verdict = 'ok'
