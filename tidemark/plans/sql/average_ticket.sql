-- uses chain
SELECT CASE WHEN (count(*)) = 0 THEN NULL ELSE sign(CAST((sum(amount)) * 10000 AS HUGEINT)) * sign(CAST((count(*)) * 10000 AS HUGEINT)) * CAST((abs(CAST((sum(amount)) * 10000 AS HUGEINT)) * 200 + abs(CAST((count(*)) * 10000 AS HUGEINT))) // (2 * abs(CAST((count(*)) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS avg_ticket FROM completed
