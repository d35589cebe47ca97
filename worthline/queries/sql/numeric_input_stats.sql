-- uses: modelling_splits
WITH cells AS (
    SELECT target, input_name, cell::DOUBLE AS cell
    FROM (SELECT * FROM modelling_splits WHERE split = 'train')
    UNPIVOT INCLUDE NULLS (cell FOR input_name IN (
        n_sessions, avg_session_duration, session_duration_std, n_orders, revenue_total,
        avg_order_value, conversion_delay_days, order_span_days, orders_per_session,
        avg_days_between_orders, days_since_last_session, session_month, session_day,
        session_quarter, session_weekday, session_hour, conversion_weekday, source_id,
        source_conversion_rate, avg_cost_per_user))
), medians AS (
    SELECT target, input_name, median(cell) AS middle FROM cells GROUP BY ALL
)
SELECT target, input_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
    middle AS median, avg(coalesce(cell, middle)) AS mean,
    CASE WHEN min(cell) = max(cell) THEN 1 ELSE stddev_pop(coalesce(cell, middle)) END AS scale
FROM cells JOIN medians USING (target, input_name)
GROUP BY target, input_name, middle
