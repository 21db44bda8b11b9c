-- uses: validate_messages
WITH starts AS (
    SELECT partition_id, arg_max(next_offset, commit_id) AS saved
    FROM offset_commits WHERE consumer_group = 'loader' GROUP BY partition_id
), marked AS (
    SELECT *, CASE
        WHEN msg_offset < saved THEN 0
        WHEN msg_offset >= min(msg_offset)
            FILTER (verdict <> 'ok' AND msg_offset >= coalesce(saved, msg_offset))
            OVER (PARTITION BY partition_id) THEN 2
        ELSE 1
    END AS read_in
    FROM validate_messages LEFT JOIN starts USING (partition_id)
)
SELECT
    load_run,
    partition_id,
    count(*) FILTER (read_in = load_run AND verdict = 'ok') AS loaded_rows,
    count(*) FILTER (read_in = load_run AND verdict <> 'ok') AS quarantined_rows,
    coalesce(max(msg_offset + 1) FILTER (read_in BETWEEN 1 AND load_run), min(saved)) AS next_offset,
    count(*) FILTER (read_in > load_run) AS waiting_messages
FROM marked, (VALUES (1), (2), (3)) AS runs (load_run)
GROUP BY load_run, partition_id
