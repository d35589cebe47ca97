-- uses: visits, purchases, spending, sessions
WITH visit_rows AS (
    SELECT *, count(*) OVER (PARTITION BY uid, start_ts) AS n_alike FROM visits
), order_rows AS (
    SELECT * FROM purchases LEFT JOIN sessions USING (uid)
), cost_rows AS (
    SELECT *, count(*) OVER (PARTITION BY source_id, dt::DATE) AS n_alike FROM spending
)
SELECT 'negative_duration' AS check_name, count(*) AS n_checked,
    count(*) FILTER (end_ts < start_ts) AS n_found
FROM visit_rows
UNION ALL
SELECT 'tied_start', count(*), count(*) FILTER (n_alike > 1) FROM visit_rows
UNION ALL
SELECT 'source_without_spend', count(*),
    count(*) FILTER (source_id NOT IN (SELECT source_id FROM spending))
FROM visit_rows
UNION ALL
SELECT 'buyer_without_visit', count(*), count(*) FILTER (first_session IS NULL) FROM order_rows
UNION ALL
SELECT 'order_before_first_visit', count(*), count(*) FILTER (buy_ts < first_session)
FROM order_rows
UNION ALL
SELECT 'non_positive_revenue', count(*), count(*) FILTER (revenue <= 0) FROM order_rows
UNION ALL
SELECT 'spend_without_visits', count(*),
    count(*) FILTER (source_id NOT IN (SELECT source_id FROM visits))
FROM cost_rows
UNION ALL
SELECT 'repeated_cost_day', count(*), count(*) FILTER (n_alike > 1) FROM cost_rows
