-- uses: sessions, order_totals
SELECT uid, n_sessions, first_session, last_session, avg_session_duration, session_duration_std,
    n_orders, revenue_total, first_order, last_order, avg_order_value,
    floor((epoch_us(first_order) - epoch_us(first_session)) / 86400e6)::BIGINT
        AS conversion_delay_days,
    floor((epoch_us(last_order) - epoch_us(first_order)) / 86400e6)::BIGINT AS order_span_days,
    n_orders / n_sessions AS orders_per_session,
    order_span_days / nullif(n_orders - 1, 0) AS avg_days_between_orders,
    floor((epoch_us(max(last_session) OVER ()) - epoch_us(last_session)) / 86400e6)::BIGINT
        AS days_since_last_session,
    days_since_last_session > 30 AS is_churned
FROM sessions LEFT JOIN order_totals USING (uid)
