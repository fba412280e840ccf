-- uses chain
SELECT state, CAST(rank AS INTEGER) AS rank, product_id, total_revenue FROM (
    SELECT state, product_id, total_revenue,
           row_number() OVER (PARTITION BY state ORDER BY total_revenue DESC, product_id) AS rank
    FROM (SELECT state, product_id, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue FROM completed GROUP BY ALL)
) WHERE rank <= 3
