-- uses: visits
WITH snapshots AS (
    SELECT date_trunc('month', start_ts)::DATE AS snapshot_month, max(start_ts) AS as_of
    FROM visits
    GROUP BY ALL
), seen AS (
    SELECT snapshot_month, as_of, uid, min(start_ts) AS first_visit, max(start_ts) AS last_visit
    FROM snapshots JOIN visits ON start_ts <= as_of
    GROUP BY ALL
)
SELECT snapshot_month, as_of, count(*) AS n_users,
    count(*) FILTER (first_visit >= snapshot_month) AS n_new,
    count(*) FILTER (last_visit <= as_of - INTERVAL 31 DAY) AS n_churned,
    n_churned / n_users AS churn_rate
FROM seen
GROUP BY snapshot_month, as_of
