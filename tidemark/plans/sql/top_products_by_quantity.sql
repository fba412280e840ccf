-- uses chain
SELECT product_id, product_name, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM completed GROUP BY ALL ORDER BY total_quantity DESC, product_id LIMIT 5
