-- uses: sessions, purchases
WITH ages AS (
    SELECT *, unnest(range(181))::INT AS age_days
    FROM (SELECT cohort_month, count(*) AS n_users FROM sessions GROUP BY cohort_month)
), aged AS (
    SELECT uid, cohort_month, revenue,
        floor((epoch_us(buy_ts) - epoch_us(first_session)) / 86400e6)::BIGINT AS order_age
    FROM purchases JOIN sessions USING (uid)
), totals AS (
    SELECT ages.cohort_month, age_days, n_users, count(DISTINCT uid) AS n_buyers,
        coalesce(sum(revenue), 0) AS revenue
    FROM ages LEFT JOIN aged ON aged.cohort_month = ages.cohort_month AND order_age <= age_days
    GROUP BY ALL
)
SELECT *, revenue / n_users AS revenue_per_user, revenue / nullif(n_buyers, 0) AS revenue_per_buyer
FROM totals
