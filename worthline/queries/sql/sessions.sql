-- uses: visits
WITH totals AS (
    SELECT uid, count(*) AS n_sessions, min(start_ts) AS first_session,
        max(start_ts) AS last_session,
        avg((epoch_us(end_ts) - epoch_us(start_ts)) / 60e6) AS avg_session_duration,
        stddev_samp((epoch_us(end_ts) - epoch_us(start_ts)) / 60e6) AS session_duration_std,
        arg_min(source_id, line_no) AS first_logged_source,
        date_trunc('month', min(start_ts))::DATE AS cohort_month
    FROM visits
    GROUP BY uid
), latest AS (
    SELECT uid, device, source_id
    FROM visits
    QUALIFY row_number() OVER (
        PARTITION BY uid ORDER BY start_ts DESC, source_id DESC, device DESC NULLS LAST) = 1
)
SELECT * FROM totals JOIN latest USING (uid)
