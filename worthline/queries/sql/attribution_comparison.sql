-- uses: sessions, last_touch_attribution, order_totals
WITH credits AS (
    SELECT 'first_logged' AS rule, uid, first_logged_source AS source_id FROM sessions
    UNION ALL
    SELECT 'last_touch', uid, source_id FROM last_touch_attribution
    UNION ALL
    SELECT 'latest', uid, source_id FROM sessions
)
SELECT rule, source_id, count(*) AS n_buyers, sum(revenue_total) AS revenue,
    count(*) / sum(count(*)) OVER (PARTITION BY rule) AS buyer_share
FROM credits JOIN order_totals USING (uid)
GROUP BY rule, source_id
