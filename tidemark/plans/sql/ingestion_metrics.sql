-- uses chain
, new_files AS (
    SELECT file_name FROM valid_files WHERE file_name NOT IN (SELECT file_name FROM load_ledger)
), new_lines AS (
    SELECT order_id, product_id, quantity, amount, status, sale_date, seller_id
    FROM valid_rows WHERE source_file IN (SELECT file_name FROM new_files)
), nums AS (
    SELECT
        (SELECT count(*) FROM new_files) AS files_loaded,
        (SELECT count(*) FROM sale_rows WHERE file_name IN (SELECT file_name FROM new_files)) AS rows_loaded,
        (SELECT count(*) FROM classified WHERE outcome <> 'valid') AS files_rejected,
        (SELECT count(*) FROM (
            SELECT * FROM new_lines
            EXCEPT
            SELECT order_id, product_id, quantity, amount, status, sale_date, seller_id
            FROM valid_rows WHERE source_file NOT IN (SELECT file_name FROM new_files)
        )) AS first_seen,
        (SELECT count(*) FROM new_lines) AS n
)
SELECT files_loaded, rows_loaded, files_rejected,
       CASE WHEN n > 0 THEN CAST((CAST(n - first_seen AS HUGEINT) * 20000 + n) // (2 * n) AS DOUBLE) / 100 END AS duplicate_pct
FROM nums
