-- uses: sessions, ltv_180, cohort_summary
SELECT uid, ltv_cohort_avg, cac_cohort_avg, conversion_rate_cohort
FROM ltv_180 JOIN sessions USING (uid) JOIN cohort_summary USING (cohort_month)
