-- uses: visits, last_touch_attribution
WITH journeys AS (
    SELECT uid, touch.source_id, count(*) AS n_visits,
        floor((epoch_us(conversion_ts) - epoch_us(min(start_ts))) / 86400e6)::BIGINT AS delay
    FROM last_touch_attribution AS touch JOIN visits USING (uid)
    WHERE start_ts <= conversion_ts
    GROUP BY uid, touch.source_id, conversion_ts
)
SELECT source_id, count(*) AS n_buyers, count(*) FILTER (delay = 0) AS n_first_day,
    avg(delay) AS mean_days, quantile_cont(delay, 0.5) AS median_days,
    quantile_cont(delay, 0.9) AS p90_days, avg(n_visits) AS mean_visits
FROM journeys
GROUP BY source_id
