-- uses chain
SELECT * FROM seller_dim
