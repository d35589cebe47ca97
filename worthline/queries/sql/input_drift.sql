-- uses: modelling_splits
WITH cells AS (
    SELECT *, input_name IN ('is_churned', 'is_weekend_session', 'device', 'source_id') AS is_named
    FROM (
        SELECT target,
            CASE WHEN split <> 'train' THEN date_trunc('month', first_session)::DATE END AS cohort_month,
            COLUMNS(* EXCLUDE (target, uid, first_session, split, label))::VARCHAR
        FROM modelling_splits
    ) UNPIVOT INCLUDE NULLS (cell FOR input_name IN (COLUMNS(* EXCLUDE (target, cohort_month))))
), deciles AS (
    SELECT target, input_name, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (
        SELECT target, input_name, list_sort(list(TRY_CAST(cell AS DOUBLE))) AS sorted
        FROM cells WHERE cohort_month IS NULL AND cell IS NOT NULL GROUP BY ALL
    )
), binned AS (
    SELECT target, cohort_month, input_name,
        CASE WHEN is_named OR cell IS NULL THEN cell
             ELSE coalesce(len([e FOR e IN edges IF TRY_CAST(cell AS DOUBLE) - e > 1e-7]), 0)::VARCHAR
        END AS bin
    FROM cells LEFT JOIN deciles USING (target, input_name)
), compared AS (
    SELECT c.target, c.cohort_month, input_name, bin,
        count(*) - count(b.cohort_month) AS in_train, count(b.cohort_month) AS in_cohort
    FROM (SELECT DISTINCT target, cohort_month FROM cells WHERE cohort_month IS NOT NULL) AS c
    JOIN binned AS b ON b.target = c.target AND coalesce(b.cohort_month = c.cohort_month, true)
    GROUP BY ALL
), shares AS (
    SELECT *, (sum(in_train) OVER w)::BIGINT AS n_train, (sum(in_cohort) OVER w)::BIGINT AS n_rows,
        greatest(in_train / n_train, 1e-4) AS p, greatest(in_cohort / n_rows, 1e-4) AS q
    FROM compared WINDOW w AS (PARTITION BY target, cohort_month, input_name)
)
SELECT target, cohort_month, input_name, n_train, n_rows, sum((q - p) * ln(q / p)) AS psi,
    sum(CASE WHEN in_train = 0 THEN in_cohort ELSE 0 END)::BIGINT AS n_unseen
FROM shares WHERE n_train > 0 GROUP BY ALL
