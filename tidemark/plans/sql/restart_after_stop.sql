-- uses chain
SELECT _source_file, count(*) AS rows FROM bronze WHERE _source_file NOT IN (SELECT file_name FROM load_ledger) GROUP BY _source_file
