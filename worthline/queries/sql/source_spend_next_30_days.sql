-- uses: spending
SELECT source_id, dt::DATE - days_before::INT AS window_start, count(*) AS n_cost_rows,
    sum(costs) AS spend
FROM (SELECT *, unnest(range(30)) AS days_before FROM spending)
GROUP BY ALL
