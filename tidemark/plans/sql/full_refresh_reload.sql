-- uses chain
SELECT * FROM bronze
