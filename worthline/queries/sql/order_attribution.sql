-- uses: visits, purchases
WITH touches AS (
    SELECT uid, start_ts AS touch_ts, max(source_id) AS source_id FROM visits GROUP BY ALL
)
SELECT purchases.*, touch_ts, source_id,
    buy_ts = min(buy_ts) OVER (PARTITION BY purchases.uid) AS is_first
FROM purchases ASOF LEFT JOIN touches ON purchases.uid = touches.uid AND buy_ts >= touch_ts
