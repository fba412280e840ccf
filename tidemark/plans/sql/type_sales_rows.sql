-- uses chain
SELECT order_id, product_id, quantity, amount, discount, status, sale_date, seller_id, ref_year, ref_month, source_file FROM typed
