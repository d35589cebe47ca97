-- uses: temporal_features, ltv_180
SELECT session_weekday, session_hour, count(*) AS n_users, count(conversion_weekday) AS n_buyers,
    n_buyers / n_users AS conversion_rate, avg(ltv.ltv_180) AS mean_ltv
FROM temporal_features LEFT JOIN ltv_180 AS ltv USING (uid)
GROUP BY session_weekday, session_hour
