-- uses: last_touch_attribution, purchases, spending
WITH aged AS (
    SELECT uid, source_id, date_trunc('month', conversion_ts)::DATE AS conversion_month, revenue,
        floor((epoch_us(buy_ts) - epoch_us(conversion_ts)) / 86400e6)::BIGINT AS order_age
    FROM purchases JOIN last_touch_attribution USING (uid)
), spent AS (
    SELECT source_id, date_trunc('month', dt)::DATE AS conversion_month, sum(costs) AS booked
    FROM spending
    GROUP BY ALL
), running AS (
    SELECT *, coalesce(booked, 0) AS spend,
        sum(revenue) OVER (PARTITION BY source_id, conversion_month ORDER BY order_age) AS earned
    FROM aged LEFT JOIN spent USING (source_id, conversion_month)
)
SELECT source_id, conversion_month, count(DISTINCT uid) AS n_buyers, sum(revenue) AS revenue,
    spend, min(order_age) FILTER (round(earned, 2) >= round(spend, 2)) AS payback_days
FROM running
GROUP BY source_id, conversion_month, spend
