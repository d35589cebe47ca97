-- uses: modelling_splits
SELECT target, uid, row_number() OVER by_uid - 1 AS position,
    (ntile(5) OVER by_uid - 1)::INT AS fold
FROM modelling_splits
WHERE split = 'train'
WINDOW by_uid AS (PARTITION BY target ORDER BY uid)
