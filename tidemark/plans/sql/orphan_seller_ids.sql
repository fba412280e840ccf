-- uses chain
SELECT DISTINCT seller_id FROM silver WHERE NOT seller_registered
