-- uses chain
, agg AS (
    SELECT ref_year, ref_month, count(DISTINCT (seller_id, order_id)) AS orders, count(*) AS lines
    FROM completed GROUP BY ALL
)
SELECT ref_year, ref_month, orders, lines, CASE WHEN (orders) = 0 THEN NULL ELSE sign(CAST((lines) * 10000 AS HUGEINT)) * sign(CAST((orders) * 10000 AS HUGEINT)) * CAST((abs(CAST((lines) * 10000 AS HUGEINT)) * 200 + abs(CAST((orders) * 10000 AS HUGEINT))) // (2 * abs(CAST((orders) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS lines_per_order FROM agg
