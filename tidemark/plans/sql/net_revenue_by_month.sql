-- uses chain
SELECT ref_year, ref_month, CAST(round(sum(amount), 2) AS DOUBLE) AS gross_revenue,
       CAST(round(sum(coalesce(discount, 0)), 2) AS DOUBLE) AS total_discount, CAST(round(sum(net_amount), 2) AS DOUBLE) AS net_revenue
FROM completed GROUP BY ALL
