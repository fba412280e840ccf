-- uses chain
SELECT seller_id, ref_year, ref_month, CAST(revenue AS DOUBLE) AS revenue,
       CAST(prev1 AS DOUBLE) AS prev1, CAST(prev2 AS DOUBLE) AS prev2
FROM lagged WHERE revenue < prev1 AND prev1 < prev2 AND pidx - pidx1 = 1 AND pidx - pidx2 = 2
ORDER BY seller_id, ref_year, ref_month
