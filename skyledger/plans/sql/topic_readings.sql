-- uses: first_messages
SELECT * FROM first_messages WHERE city IS NOT NULL AND observed_at IS NOT NULL
