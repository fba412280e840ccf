-- uses chain
SELECT product_id, product_name, category, unit FROM products
