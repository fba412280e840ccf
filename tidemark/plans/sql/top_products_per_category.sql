-- uses chain
SELECT category, CAST(rank AS INTEGER) AS rank, product_id, total_quantity FROM (
    SELECT category, product_id, total_quantity,
           row_number() OVER (PARTITION BY category ORDER BY total_quantity DESC, product_id) AS rank
    FROM (SELECT category, product_id, CAST(sum(quantity) AS BIGINT) AS total_quantity FROM completed GROUP BY ALL)
) WHERE rank <= 3
