-- uses chain
SELECT order_id, product_id, seller_id, count(*) AS versions,
       list_sort(list(DISTINCT status)) AS statuses, list_sort(list(DISTINCT source_file)) AS files
FROM silver GROUP BY order_id, product_id, seller_id HAVING count(*) > 1
