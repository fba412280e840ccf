-- uses chain
SELECT state, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue
FROM completed GROUP BY state ORDER BY total_revenue DESC, state NULLS FIRST
