-- uses: flatten_response, sound_messages
SELECT response_id, city, observed_at, received_at
FROM flatten_response AS fetched JOIN api_responses USING (response_id, city)
WHERE observed_at IS NOT NULL AND NOT EXISTS (
    SELECT * FROM sound_messages AS sent
    WHERE sent.city = fetched.city
        AND sent.observed_at = fetched.observed_at
        AND published_at BETWEEN received_at AND received_at + INTERVAL 10 MINUTE
)
