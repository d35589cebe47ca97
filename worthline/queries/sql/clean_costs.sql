-- uses: parsed_costs
SELECT min(line_no) AS line_no, source_value AS source_id, dt, costs_value AS costs,
    dt_value AS date
FROM parsed_costs
WHERE source_value IS NOT NULL AND dt_value IS NOT NULL AND costs_value IS NOT NULL
GROUP BY ALL
