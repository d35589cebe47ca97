-- uses: behavioral_features, temporal_features, marketing_features, ltv_180, cac_source_30, cohort_features
SELECT *
FROM behavioral_features
JOIN temporal_features USING (uid)
JOIN marketing_features USING (uid)
LEFT JOIN ltv_180 USING (uid)
LEFT JOIN cac_source_30 USING (uid)
LEFT JOIN cohort_features USING (uid)
