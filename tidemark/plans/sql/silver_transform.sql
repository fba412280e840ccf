-- uses chain
SELECT * FROM silver
