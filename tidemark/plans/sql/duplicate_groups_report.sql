-- uses chain
SELECT order_id, product_id, quantity, amount, status, sale_date, seller_id,
       count(*) AS copies, count(DISTINCT source_file) AS files, min(source_file) AS kept_file
FROM valid_rows
GROUP BY order_id, product_id, quantity, amount, status, sale_date, seller_id
HAVING count(*) > 1
