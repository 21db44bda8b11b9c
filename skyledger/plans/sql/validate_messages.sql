-- uses: checked_texts
SELECT id AS partition_id, msg_offset, verdict, reading.* FROM checked_texts WHERE kind = 'message'
