-- uses: order_totals, visits
SELECT *, uid IN (SELECT uid FROM visits) AS has_visit FROM order_totals
