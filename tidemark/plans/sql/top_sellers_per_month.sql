-- uses chain
SELECT ref_year, ref_month, CAST(rank AS INTEGER) AS rank, seller_id, total_revenue FROM (
    SELECT ref_year, ref_month, seller_id, total_revenue,
           row_number() OVER (PARTITION BY ref_year, ref_month ORDER BY total_revenue DESC, seller_id) AS rank
    FROM (SELECT ref_year, ref_month, seller_id, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue FROM completed GROUP BY ALL)
) WHERE rank <= 5
