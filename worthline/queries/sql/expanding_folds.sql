-- uses: modelling_splits
WITH numbered AS (
    SELECT target, uid, count(*) OVER (PARTITION BY target) AS n,
        row_number() OVER (PARTITION BY target ORDER BY first_session, uid) - 1 AS position
    FROM modelling_splits
    WHERE split = 'train'
)
SELECT target, fold, uid, position,
    CASE WHEN position < n - (5 - fold) * (n // 6) THEN 'fit' ELSE 'score' END AS role
FROM (SELECT *, unnest(range(5))::INT AS fold FROM numbered)
WHERE n >= 6 AND position < n - (4 - fold) * (n // 6)
