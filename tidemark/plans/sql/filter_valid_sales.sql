-- uses chain
SELECT * FROM valid_rows
