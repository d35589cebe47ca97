-- The complete, distinct rows of the visit log.
SELECT min(line_no) AS line_no, uid, start_ts, end_ts, device, source_id
FROM visit_log
WHERE uid IS NOT NULL AND start_ts IS NOT NULL AND end_ts IS NOT NULL AND source_id IS NOT NULL
GROUP BY ALL
