-- uses: checked_texts
SELECT id AS partition_id, msg_offset, doc IS NOT NULL AS decoded, doc AS payload_text
FROM checked_texts
WHERE kind = 'message'
