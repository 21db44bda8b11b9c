-- uses: sound_messages
SELECT * FROM sound_messages
QUALIFY row_number() OVER (
    PARTITION BY city, observed_at ORDER BY published_at, partition_id, msg_offset
) = 1
