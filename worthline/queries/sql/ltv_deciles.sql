-- uses: ltv_180
WITH ranked AS (
    SELECT round(ltv.ltv_180, 2) AS amount,
        ntile(10) OVER (ORDER BY round(ltv.ltv_180, 2) DESC, uid)::INT AS decile
    FROM ltv_180 AS ltv
)
SELECT decile, count(*) AS n_users, min(amount) AS min_ltv, max(amount) AS max_ltv,
    sum(amount) AS total_ltv,
    sum(sum(amount)) OVER (ORDER BY decile) / nullif(sum(sum(amount)) OVER (), 0)
        AS cumulative_share
FROM ranked
GROUP BY decile
