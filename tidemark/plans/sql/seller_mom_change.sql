-- uses chain
SELECT seller_id, ref_year, ref_month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(prev1 AS DOUBLE) AS prev_revenue, CASE WHEN (prev1) = 0 THEN NULL ELSE sign(CAST((revenue - prev1) * 10000 AS HUGEINT)) * sign(CAST((prev1) * 10000 AS HUGEINT)) * CAST((abs(CAST((revenue - prev1) * 10000 AS HUGEINT)) * 20000 + abs(CAST((prev1) * 10000 AS HUGEINT))) // (2 * abs(CAST((prev1) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS mom_pct
FROM lagged WHERE prev1 IS NOT NULL ORDER BY seller_id, ref_year, ref_month
