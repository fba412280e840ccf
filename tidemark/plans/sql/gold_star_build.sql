-- uses chain
SELECT * FROM gold
