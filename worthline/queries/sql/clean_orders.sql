-- uses: parsed_orders
SELECT min(line_no) AS line_no, uid_value AS uid, buy_value AS buy_ts, revenue_value AS revenue
FROM parsed_orders
WHERE uid_value IS NOT NULL AND buy_value IS NOT NULL AND revenue_value IS NOT NULL
GROUP BY ALL
