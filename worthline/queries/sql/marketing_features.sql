-- uses: sessions, source_summary
SELECT uid, device, source_id, source_conversion_rate, avg_cost_per_user
FROM sessions JOIN source_summary USING (source_id)
