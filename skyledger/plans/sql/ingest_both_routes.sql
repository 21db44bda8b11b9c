-- uses: sound_messages, flatten_response
WITH per_reading AS (
    SELECT city, sum(by_topic) AS by_topic, sum(1 - by_topic) AS directly
    FROM (
        SELECT city, observed_at, 1 AS by_topic FROM sound_messages
        UNION ALL
        SELECT city, observed_at, 0 FROM flatten_response
    )
    GROUP BY city, observed_at
)
SELECT
    city,
    sum(by_topic)::BIGINT AS topic_rows,
    sum(directly)::BIGINT AS direct_rows,
    count(*) AS readings,
    count(*) FILTER (by_topic > 0 AND directly > 0) AS shared_readings
FROM per_reading
GROUP BY city
