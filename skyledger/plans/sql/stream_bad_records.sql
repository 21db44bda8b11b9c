-- uses: validate_messages
SELECT partition_id, msg_offset, published_at, verdict, octet_length(payload) AS payload_bytes
FROM validate_messages JOIN topic_messages USING (partition_id, msg_offset)
WHERE verdict <> 'ok'
