-- uses: validate_messages
WITH saved AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS committed_offset
    FROM offset_commits WHERE consumer_group = 'archive' GROUP BY partition_id
), starts AS (
    SELECT
        partition_id,
        committed_offset,
        CASE
            WHEN committed_offset IS NULL THEN 'none'
            WHEN committed_offset < min(msg_offset) THEN 'expired'
            WHEN committed_offset > max(msg_offset) + 1 THEN 'beyond'
            ELSE 'valid'
        END AS position_state,
        if(position_state = 'valid', committed_offset, min(msg_offset)) AS start_offset,
        if(position_state = 'expired', start_offset - committed_offset, 0) AS lost_offsets
    FROM topic_messages LEFT JOIN saved USING (partition_id)
    GROUP BY partition_id, committed_offset
)
SELECT
    starts.*,
    count(*) FILTER (msg_offset >= start_offset AND verdict = 'ok') AS loaded_rows,
    count(*) FILTER (msg_offset >= start_offset AND verdict <> 'ok') AS quarantined_rows,
    max(msg_offset) + 1 AS next_offset
FROM starts JOIN validate_messages USING (partition_id)
GROUP BY ALL
