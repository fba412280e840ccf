-- uses chain
SELECT count(*) AS total, count(*) FILTER (WHERE status = 'cancelled') AS cancelados,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((CAST(count(*) FILTER (WHERE status = 'cancelled') AS HUGEINT) * 20000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS pct_cancelados
FROM gold
