-- uses chain
, agg AS (
    SELECT ref_year, ref_month, sum(amount) AS total,
           coalesce(sum(amount) FILTER (WHERE NOT seller_registered), 0) AS seller_part,
           coalesce(sum(amount) FILTER (WHERE NOT product_registered), 0) AS product_part
    FROM completed GROUP BY ALL
)
SELECT ref_year, ref_month, CAST(round(total, 2) AS DOUBLE) AS total_revenue,
       CAST(round(seller_part, 2) AS DOUBLE) AS unregistered_seller_revenue,
       CAST(round(product_part, 2) AS DOUBLE) AS unregistered_product_revenue,
       CASE WHEN (total) = 0 THEN NULL ELSE sign(CAST((seller_part) * 10000 AS HUGEINT)) * sign(CAST((total) * 10000 AS HUGEINT)) * CAST((abs(CAST((seller_part) * 10000 AS HUGEINT)) * 20000 + abs(CAST((total) * 10000 AS HUGEINT))) // (2 * abs(CAST((total) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS seller_pct,
       CASE WHEN (total) = 0 THEN NULL ELSE sign(CAST((product_part) * 10000 AS HUGEINT)) * sign(CAST((total) * 10000 AS HUGEINT)) * CAST((abs(CAST((product_part) * 10000 AS HUGEINT)) * 20000 + abs(CAST((total) * 10000 AS HUGEINT))) // (2 * abs(CAST((total) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS product_pct
FROM agg
