-- uses chain
SELECT v.file_name AS filename, v.seller_id, v.ref_year, v.ref_month,
       CAST(count(r.file_name) AS BIGINT) AS row_count, (SELECT run_ts FROM run_clock) AS processed_at
FROM valid_files v
LEFT JOIN sale_rows r USING (file_name)
WHERE v.file_name NOT IN (SELECT file_name FROM load_ledger)
GROUP BY v.file_name, v.seller_id, v.ref_year, v.ref_month
