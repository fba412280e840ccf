-- uses chain
SELECT seller_id, ref_year, ref_month, count(*) AS total_rows,
       CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue,
       count(*) FILTER (WHERE status = 'cancelled') AS cancelled
FROM silver GROUP BY ALL ORDER BY ALL
