-- uses chain
SELECT file_name FROM discovered
