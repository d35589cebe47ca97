-- uses: feature_dataset
SELECT target, uid, first_session,
    CASE WHEN first_session < '2018-01-01' THEN 'train'
         WHEN first_session < '2018-04-01' THEN 'validation'
         ELSE 'test' END AS split,
    label, n_sessions, avg_session_duration, session_duration_std, n_orders, revenue_total,
    avg_order_value, conversion_delay_days, order_span_days, orders_per_session,
    avg_days_between_orders, days_since_last_session, is_churned, session_month, session_day,
    session_quarter, session_weekday, session_hour, is_weekend_session, conversion_weekday,
    device, source_id, source_conversion_rate, avg_cost_per_user
FROM (
    SELECT *, 'ltv_180' AS target, ltv_180 AS label FROM feature_dataset
    UNION ALL
    SELECT *, 'cac_source_30', cac_source_30 FROM feature_dataset
)
WHERE label IS NOT NULL
