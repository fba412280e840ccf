-- uses chain
SELECT * FROM bronze WHERE _source_file NOT IN (SELECT file_name FROM load_ledger)
