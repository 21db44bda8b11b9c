WITH positions AS (
    SELECT consumer_group, partition_id, arg_max(next_offset, commit_id) AS next_offset
    FROM offset_commits
    GROUP BY ALL
)
SELECT
    consumer_group,
    partition_id,
    next_offset,
    count(*) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS waiting_messages,
    min(published_at) FILTER (next_offset IS NULL OR msg_offset >= next_offset) AS oldest_waiting_at
FROM (
    SELECT *, unnest((SELECT list(DISTINCT consumer_group) FROM offset_commits)) AS consumer_group
    FROM topic_messages
) LEFT JOIN positions USING (consumer_group, partition_id)
GROUP BY ALL
