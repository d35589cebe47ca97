-- uses: last_touch_attribution, ltv_180, spending
WITH won AS (
    SELECT source_id, count(*) AS buyers, sum(ltv.ltv_180) AS earned
    FROM last_touch_attribution LEFT JOIN ltv_180 AS ltv USING (uid)
    GROUP BY source_id
), spent AS (
    SELECT source_id, sum(costs) AS spend FROM spending GROUP BY source_id
)
SELECT source_id, coalesce(buyers, 0) AS n_buyers, coalesce(earned, 0) AS ltv_total, spend,
    spend / buyers AS cost_per_buyer, (ltv_total - spend) / nullif(spend, 0) AS romi
FROM won FULL JOIN spent USING (source_id)
