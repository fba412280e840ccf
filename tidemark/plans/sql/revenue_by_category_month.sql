-- uses chain
SELECT ref_year, ref_month, category, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM completed GROUP BY ALL
