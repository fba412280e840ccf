-- uses chain
SELECT (SELECT run_ts FROM run_clock) AS pipeline_run_ts, count(*) AS total_records,
       count(DISTINCT seller_id) AS distinct_sellers, count(DISTINCT product_id) AS distinct_products,
       min(sale_date) AS earliest_sale, max(sale_date) AS latest_sale,
       coalesce(CAST(round(sum(amount) FILTER (WHERE status = 'completed'), 2) AS DOUBLE), 0.0) AS total_revenue,
       CASE WHEN (count(*) FILTER (WHERE status = 'completed')) = 0 THEN NULL ELSE sign(CAST((sum(amount) FILTER (WHERE status = 'completed')) * 10000 AS HUGEINT)) * sign(CAST((count(*) FILTER (WHERE status = 'completed')) * 10000 AS HUGEINT)) * CAST((abs(CAST((sum(amount) FILTER (WHERE status = 'completed')) * 10000 AS HUGEINT)) * 200 + abs(CAST((count(*) FILTER (WHERE status = 'completed')) * 10000 AS HUGEINT))) // (2 * abs(CAST((count(*) FILTER (WHERE status = 'completed')) * 10000 AS HUGEINT))) AS DOUBLE) / 100 END AS avg_ticket,
       CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((CAST(count(*) FILTER (WHERE status = 'cancelled') AS HUGEINT) * 20000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS cancel_pct
FROM gold
