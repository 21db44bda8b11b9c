-- uses: split_chronological
SELECT
    unnest([
        'raw', 'cleaned', 'labelled', 'train', 'test', 'train_complete', 'test_complete'
    ]) AS stage,
    unnest([
        (SELECT count(*) FROM raw_observations),
        (SELECT count(*) FROM clean_observations),
        count(*),
        count(*) FILTER (split = 'train'),
        count(*) FILTER (split = 'test'),
        count(*) FILTER (split = 'train' AND complete),
        count(*) FILTER (split = 'test' AND complete)
    ]) AS row_count
FROM split_chronological
