-- uses: sessions, behavioral_features
SELECT source_id, device, count(*) AS n_users, count(*) FILTER (is_churned) AS n_churned,
    n_churned / n_users AS churn_rate,
    coalesce(sum(revenue_total) FILTER (is_churned), 0) AS churned_revenue
FROM sessions JOIN behavioral_features USING (uid)
GROUP BY source_id, device
