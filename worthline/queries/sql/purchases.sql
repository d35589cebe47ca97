-- The complete, distinct rows of the order log.
SELECT DISTINCT uid, buy_ts, revenue
FROM order_log
WHERE uid IS NOT NULL AND buy_ts IS NOT NULL AND NOT isnan(revenue)
