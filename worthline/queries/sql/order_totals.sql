-- uses: purchases
SELECT uid, count(*) AS n_orders, sum(revenue) AS revenue_total, avg(revenue) AS avg_order_value,
    min(buy_ts) AS first_order, max(buy_ts) AS last_order
FROM purchases
GROUP BY uid
