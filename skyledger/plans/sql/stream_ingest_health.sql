-- uses: topic_readings
WITH kinds AS (
    SELECT date_trunc('hour', sent.published_at) AS hour_start, CASE
        WHEN verdict <> 'ok' THEN 'rejected'
        WHEN checked.city IS NULL OR checked.observed_at IS NULL THEN 'keyless'
        WHEN kept.city IS NULL THEN 'repeated'
        WHEN sent.published_at > kept.observed_at + INTERVAL 1 HOUR THEN 'late'
        ELSE 'on_time'
    END AS kind
    FROM topic_messages AS sent
    JOIN validate_messages AS checked USING (partition_id, msg_offset)
    LEFT JOIN topic_readings AS kept USING (partition_id, msg_offset)
)
SELECT
    hour_start,
    count(*) AS messages,
    count(*) FILTER (kind = 'rejected') AS rejected,
    count(*) FILTER (kind = 'keyless') AS keyless,
    count(*) FILTER (kind = 'repeated') AS repeated,
    count(*) FILTER (kind = 'late') AS late,
    count(*) FILTER (kind = 'on_time') AS on_time
FROM kinds
GROUP BY hour_start
