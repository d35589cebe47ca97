-- uses: parsed_visits, parsed_orders, parsed_costs
WITH faults (log_name, line_no, column_name, field) AS (
    SELECT 'visits', line_no, 'uid', uid FROM parsed_visits WHERE uid_value IS NULL
    UNION ALL
    SELECT 'visits', line_no, 'start_ts', start_ts FROM parsed_visits WHERE start_value IS NULL
    UNION ALL
    SELECT 'visits', line_no, 'end_ts', end_ts FROM parsed_visits WHERE end_value IS NULL
    UNION ALL
    SELECT 'visits', line_no, 'source_id', source_id FROM parsed_visits WHERE source_value IS NULL
    UNION ALL
    SELECT 'orders', line_no, 'uid', uid FROM parsed_orders WHERE uid_value IS NULL
    UNION ALL
    SELECT 'orders', line_no, 'buy_ts', buy_ts FROM parsed_orders WHERE buy_value IS NULL
    UNION ALL
    SELECT 'orders', line_no, 'revenue', revenue FROM parsed_orders WHERE revenue_value IS NULL
    UNION ALL
    SELECT 'costs', line_no, 'source_id', source_id FROM parsed_costs WHERE source_value IS NULL
    UNION ALL
    SELECT 'costs', line_no, 'dt', dt FROM parsed_costs WHERE dt_value IS NULL
    UNION ALL
    SELECT 'costs', line_no, 'costs', costs FROM parsed_costs WHERE costs_value IS NULL
)
SELECT log_name, line_no, column_name,
    CASE WHEN trim(field, ' ') <> '' THEN 'malformed' ELSE 'missing' END AS reason,
    CASE WHEN trim(field, ' ') <> '' THEN field END AS raw_value
FROM faults
