-- uses chain
SELECT product_id, product_name, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue
FROM completed GROUP BY ALL ORDER BY total_revenue DESC, product_id LIMIT 5
