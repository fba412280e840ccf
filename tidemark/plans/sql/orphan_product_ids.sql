-- uses chain
SELECT DISTINCT product_id FROM silver WHERE NOT product_registered
