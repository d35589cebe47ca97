-- uses: sessions, order_totals, ltv_180, cac_source_30
SELECT cohort_month, count(*) AS n_users, count(n_orders) AS n_buyers,
    nullif(count(n_orders), 0) / count(*) AS conversion_rate_cohort,
    count(ltv.ltv_180) AS n_ltv, avg(ltv.ltv_180) AS ltv_cohort_avg,
    count(cac.cac_source_30) AS n_cac, avg(cac.cac_source_30) AS cac_cohort_avg
FROM sessions
LEFT JOIN order_totals USING (uid)
LEFT JOIN ltv_180 AS ltv USING (uid)
LEFT JOIN cac_source_30 AS cac USING (uid)
GROUP BY cohort_month
