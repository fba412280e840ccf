-- uses chain
SELECT file_name, seller_id, ref_year, ref_month FROM valid_files WHERE file_name NOT IN (SELECT file_name FROM load_ledger)
