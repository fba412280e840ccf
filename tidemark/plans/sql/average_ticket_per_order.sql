-- uses chain
, orders AS (
    SELECT seller_id, order_id, sum(amount) AS total FROM completed GROUP BY ALL
)
SELECT count(*) AS orders, CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST((sum(total)) * 10000 AS HUGEINT)) * sign(CAST((count(*)) * 10000 AS HUGEINT)) * CAST((abs(CAST((sum(total)) * 10000 AS HUGEINT)) * 200 + abs(CAST((count(*)) * 10000 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS avg_ticket FROM orders
