-- uses: visits, purchases, sessions
WITH visited AS (
    SELECT DISTINCT uid, date_trunc('month', start_ts)::DATE AS active_month FROM visits
), bought AS (
    SELECT DISTINCT uid, date_trunc('month', buy_ts)::DATE AS active_month, true AS has_bought
    FROM purchases
), members AS (
    SELECT uid, cohort_month, count(*) OVER (PARTITION BY cohort_month) AS n_users FROM sessions
)
SELECT cohort_month, date_diff('month', cohort_month, active_month)::INT AS month_offset, n_users,
    count(*) AS n_active, count(has_bought) AS n_active_buyers, count(*) / n_users AS retention
FROM visited JOIN members USING (uid) LEFT JOIN bought USING (uid, active_month)
GROUP BY cohort_month, month_offset, n_users
