-- uses: visits, order_totals
SELECT uid, first_order AS conversion_ts, start_ts AS touch_ts, source_id, device
FROM visits JOIN order_totals USING (uid)
WHERE start_ts <= first_order
QUALIFY row_number() OVER (
    PARTITION BY uid ORDER BY start_ts DESC, source_id DESC, device DESC NULLS LAST) = 1
