-- uses: sessions
SELECT * EXCLUDE (first_logged_source, cohort_month) FROM sessions
