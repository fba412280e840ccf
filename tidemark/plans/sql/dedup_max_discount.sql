-- uses chain
SELECT * EXCLUDE (rn) FROM (
    SELECT v.*, row_number() OVER (
        PARTITION BY order_id, product_id, quantity, amount, status, sale_date, seller_id
        ORDER BY discount DESC NULLS LAST, source_file) AS rn
    FROM valid_rows v
) WHERE rn = 1
