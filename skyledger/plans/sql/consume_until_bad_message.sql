-- uses: validate_messages
SELECT
    partition_id,
    count(*) FILTER (stop IS NULL OR msg_offset < stop) AS loaded_rows,
    min(stop) AS blocked_offset,
    min(verdict) FILTER (msg_offset = stop) AS verdict,
    count(*) FILTER (msg_offset >= stop) AS waiting_rows
FROM (
    SELECT *, min(msg_offset) FILTER (verdict <> 'ok') OVER (PARTITION BY partition_id) AS stop
    FROM validate_messages
)
GROUP BY partition_id
