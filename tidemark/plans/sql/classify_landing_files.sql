-- uses chain
SELECT file_name, outcome FROM classified
