-- uses chain
, m AS (
    SELECT count(*) AS n,
           CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((CAST(count(*) FILTER (WHERE status = 'cancelled') AS HUGEINT) * 20000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS cancel_pct,
           count(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS bad_amounts,
           CASE WHEN (count(*)) = 0 THEN NULL ELSE CAST((CAST(count(*) FILTER (WHERE seller_registered) AS HUGEINT) * 20000 + (count(*))) // (2 * (count(*))) AS DOUBLE) / 100 END AS coverage,
           count(*) FILTER (WHERE sale_date < DATE '2020-01-01' OR sale_date > DATE '2030-12-31') AS out_of_range
    FROM gold
), r AS (
    SELECT 0 AS pos, 'min_rows_gold_fact_sales' AS "check", CAST(n AS DOUBLE) AS result, 100.0 AS threshold, result >= threshold AS met, true AS critical FROM m
    UNION ALL SELECT 1, 'cancel_rate_below_threshold', cancel_pct, 60.0, cancel_pct <= 60.0, true FROM m
    UNION ALL SELECT 2, 'no_null_or_negative_amount', CAST(bad_amounts AS DOUBLE), 0.0, bad_amounts = 0, true FROM m
    UNION ALL SELECT 3, 'registered_sellers_coverage_pct', coverage, 70.0, coverage >= 70.0, true FROM m
    UNION ALL SELECT 4, 'sale_dates_in_valid_range', CAST(out_of_range AS DOUBLE), 0.0, out_of_range = 0, false FROM m
    UNION ALL SELECT 5, 'dim_seller_not_empty', CAST((SELECT count(*) FROM seller_dim) AS DOUBLE), 1.0,
                     (SELECT count(*) FROM seller_dim) >= 1, true
    UNION ALL SELECT 6, 'dim_product_not_empty', CAST((SELECT count(*) FROM product_dim) AS DOUBLE), 1.0,
                     (SELECT count(*) FROM product_dim) >= 1, true
)
SELECT "check", result, CASE WHEN result IS NOT NULL THEN CAST(threshold AS DOUBLE) END AS threshold,
       CASE WHEN result IS NULL THEN 'ERROR' WHEN met THEN 'PASS' WHEN critical THEN 'FAIL_CRITICAL' ELSE 'WARN' END AS status
FROM r ORDER BY pos
