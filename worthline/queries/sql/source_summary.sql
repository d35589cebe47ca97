-- uses: visits, sessions, order_totals, spending
WITH sources AS (
    SELECT source_id FROM visits UNION SELECT source_id FROM spending
), audiences AS (
    SELECT first_logged_source AS source_id, count(*) AS users, count(n_orders) AS buyers
    FROM sessions LEFT JOIN order_totals USING (uid)
    GROUP BY first_logged_source
), spent AS (
    SELECT source_id, sum(costs) AS spend FROM spending GROUP BY source_id
)
SELECT source_id, coalesce(users, 0) AS n_users, coalesce(buyers, 0) AS n_buyers,
    buyers / users AS source_conversion_rate, spend, spend / users AS avg_cost_per_user
FROM sources LEFT JOIN audiences USING (source_id) LEFT JOIN spent USING (source_id)
