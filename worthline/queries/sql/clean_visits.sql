-- uses: parsed_visits
SELECT min(line_no) AS line_no, uid_value AS uid, start_value AS start_ts, end_value AS end_ts,
    nullif(device, '') AS device, source_value AS source_id
FROM parsed_visits
WHERE uid_value IS NOT NULL AND start_value IS NOT NULL AND end_value IS NOT NULL
    AND source_value IS NOT NULL
GROUP BY ALL
