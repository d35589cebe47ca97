-- uses: sessions, last_touch_attribution
SELECT uid, first_logged_source AS first_logged, touch.source_id AS last_touch,
    sessions.source_id AS latest
FROM sessions LEFT JOIN last_touch_attribution AS touch USING (uid)
