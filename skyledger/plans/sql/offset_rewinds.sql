SELECT
    *,
    lag(next_offset) OVER (PARTITION BY consumer_group, partition_id ORDER BY commit_id)
        AS from_offset
FROM offset_commits
QUALIFY next_offset < from_offset
