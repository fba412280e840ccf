-- uses chain
, items AS (
    SELECT DISTINCT seller_id, order_id, product_id FROM deduped WHERE status = 'completed'
), totals AS (
    SELECT product_id, count(*) AS orders FROM items GROUP BY ALL
), pairs AS (
    SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS together
    FROM items a JOIN items b USING (seller_id, order_id) WHERE a.product_id < b.product_id GROUP BY ALL
)
SELECT product_a, product_b, together AS orders_together, a.orders AS orders_a, b.orders AS orders_b,
       together * (SELECT count(*) FROM (SELECT DISTINCT seller_id, order_id FROM items)) / (a.orders * b.orders) AS lift
FROM pairs JOIN totals a ON a.product_id = product_a JOIN totals b ON b.product_id = product_b
