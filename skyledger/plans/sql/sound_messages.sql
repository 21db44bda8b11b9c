-- uses: validate_messages
SELECT checked.* EXCLUDE (verdict), published_at
FROM validate_messages AS checked JOIN topic_messages USING (partition_id, msg_offset)
WHERE verdict = 'ok'
