-- uses chain
SELECT * FROM product_dim
