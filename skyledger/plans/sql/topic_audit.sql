-- uses: validate_messages
SELECT
    partition_id,
    count(*) AS messages,
    min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset,
    max(msg_offset) - min(msg_offset) + 1 - count(*) AS skipped_offsets,
    coalesce(sum(octet_length(payload)), 0)::BIGINT AS payload_bytes,
    count(*) FILTER (verdict <> 'ok') AS rejected,
    max(published_at) AS last_published_at
FROM topic_messages JOIN validate_messages USING (partition_id, msg_offset)
GROUP BY partition_id
