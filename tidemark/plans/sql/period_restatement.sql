-- uses chain
, earlier AS (
    SELECT ref_year, ref_month, amount, status, row_number() OVER (
        PARTITION BY order_id, product_id, quantity, amount, status, sale_date, seller_id ORDER BY source_file) AS rn
    FROM valid_rows WHERE source_file IN (SELECT file_name FROM load_ledger)
), b AS (
    SELECT ref_year, ref_month, round(sum(amount), 2) AS revenue FROM earlier WHERE rn = 1 AND status = 'completed' GROUP BY ALL
), a AS (
    SELECT ref_year, ref_month, round(sum(amount), 2) AS revenue FROM deduped WHERE status = 'completed' GROUP BY ALL
), n AS (
    SELECT ref_year, ref_month, count(*) AS files FROM valid_files
    WHERE file_name NOT IN (SELECT file_name FROM load_ledger) GROUP BY ALL
)
SELECT ref_year, ref_month, CAST(b.revenue AS DOUBLE) AS revenue_before, CAST(a.revenue AS DOUBLE) AS revenue_after,
       CAST(coalesce(a.revenue, 0) - coalesce(b.revenue, 0) AS DOUBLE) AS revenue_change, coalesce(n.files, 0) AS new_files
FROM a FULL JOIN b USING (ref_year, ref_month) LEFT JOIN n USING (ref_year, ref_month)
