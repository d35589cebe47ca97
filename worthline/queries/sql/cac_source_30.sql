-- uses: last_touch_attribution, spending
SELECT uid, coalesce(sum(costs), 0) AS cac_source_30
FROM last_touch_attribution AS touch
LEFT JOIN spending ON spending.source_id = touch.source_id
    AND dt >= conversion_ts AND dt < conversion_ts + INTERVAL 30 DAY
GROUP BY uid
