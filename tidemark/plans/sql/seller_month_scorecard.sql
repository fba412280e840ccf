-- uses chain
, agg AS (
    SELECT seller_id, ref_year, ref_month, count(*) AS rows,
           coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS gross,
           coalesce(sum(net_amount) FILTER (WHERE status = 'completed'), 0) AS net,
           count(*) FILTER (WHERE status = 'cancelled') AS cancelled
    FROM gold GROUP BY ALL
)
SELECT a.seller_id, d.seller_name, a.ref_year, a.ref_month, a.rows,
       CAST(round(a.gross, 2) AS DOUBLE) AS completed_revenue, CAST(round(a.net, 2) AS DOUBLE) AS completed_net,
       CASE WHEN (a.rows) = 0 THEN NULL ELSE CAST((CAST(a.cancelled AS HUGEINT) * 20000 + (a.rows)) // (2 * (a.rows)) AS DOUBLE) / 100 END AS cancel_pct
FROM agg a LEFT JOIN seller_dim d USING (seller_id)
