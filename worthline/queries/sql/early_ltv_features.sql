-- uses: visits, purchases, spending, ltv_180
WITH cutoffs AS (
    SELECT uid, min(start_ts) AS first_session, min(start_ts) + INTERVAL 7 DAY AS cutoff_ts
    FROM visits GROUP BY uid
), early_visits AS (
    SELECT uid, first_session, cutoff_ts, count(*) AS n_sessions, max(start_ts) AS last_session,
        avg(epoch(end_ts - start_ts) / 60) AS avg_session_duration,
        stddev_samp(epoch(end_ts - start_ts) / 60) AS session_duration_std,
        first(device ORDER BY start_ts DESC, source_id DESC, device DESC NULLS LAST) AS device,
        first(source_id ORDER BY start_ts DESC, source_id DESC) AS source_id
    FROM visits JOIN cutoffs USING (uid) WHERE start_ts < cutoff_ts GROUP BY ALL
), early_orders AS (
    SELECT uid, count(*) AS n_orders, sum(revenue) AS revenue_total, min(buy_ts) AS first_order,
        floor(epoch(max(buy_ts) - min(buy_ts)) / 86400)::BIGINT AS order_span_days
    FROM purchases JOIN cutoffs USING (uid) WHERE buy_ts < cutoff_ts GROUP BY uid
), members AS (
    SELECT cutoff_ts, uid, arg_min(source_id, line_no) AS source_id
    FROM (SELECT DISTINCT cutoff_ts FROM cutoffs) JOIN visits ON start_ts < cutoff_ts GROUP BY ALL
), audiences AS (
    SELECT cutoff_ts, source_id, count(*) AS n_users,
        count(*) FILTER (bought < cutoff_ts) AS n_buyers
    FROM members LEFT JOIN (SELECT uid, min(buy_ts) AS bought FROM purchases GROUP BY uid) USING (uid)
    GROUP BY ALL
)
SELECT uid, first_session, cutoff_ts, n_sessions, avg_session_duration, session_duration_std,
    n_orders, revenue_total, revenue_total / n_orders AS avg_order_value,
    floor(epoch(first_order - first_session) / 86400)::BIGINT AS conversion_delay_days,
    order_span_days, n_orders / n_sessions AS orders_per_session,
    order_span_days / nullif(n_orders - 1, 0) AS avg_days_between_orders,
    floor(epoch(cutoff_ts - last_session) / 86400)::BIGINT AS days_since_last_session,
    month(first_session)::INT AS session_month, day(first_session)::INT AS session_day,
    quarter(first_session)::INT AS session_quarter,
    (isodow(first_session) - 1)::INT AS session_weekday, hour(first_session)::INT AS session_hour,
    isodow(first_session) > 5 AS is_weekend_session,
    (isodow(first_order) - 1)::INT AS conversion_weekday, device, source_id,
    n_buyers / n_users AS source_conversion_rate,
    (SELECT sum(costs) FROM spending AS s WHERE s.source_id = v.source_id AND dt < v.cutoff_ts)
        / n_users AS avg_cost_per_user,
    ltv_180.ltv_180,
    (SELECT max(start_ts) FROM visits) >= first_session + INTERVAL 181 DAY AS is_mature
FROM early_visits AS v
LEFT JOIN early_orders USING (uid)
LEFT JOIN audiences USING (cutoff_ts, source_id)
LEFT JOIN ltv_180 USING (uid)
