-- The complete, distinct rows of the cost log.
SELECT DISTINCT source_id, dt, costs
FROM cost_log
WHERE source_id IS NOT NULL AND dt IS NOT NULL AND NOT isnan(costs)
