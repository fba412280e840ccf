-- uses chain
SELECT source_file, raw_order_id AS order_id, raw_product_id AS product_id,
       raw_quantity AS quantity, raw_amount AS amount, raw_status AS status, raw_sale_date AS sale_date,
       list_filter([
           CASE WHEN order_id IS NULL THEN 'order_id_missing' END,
           CASE WHEN product_id IS NULL THEN 'product_id_invalid' END,
           CASE WHEN seller_id IS NULL THEN 'seller_id_missing' END,
           CASE WHEN sale_date IS NULL THEN 'sale_date_invalid' END,
           CASE WHEN NOT coalesce(amount > 0, false) THEN 'amount_not_positive' END,
           CASE WHEN NOT coalesce(quantity > 0, false) THEN 'quantity_not_positive' END,
           CASE WHEN NOT coalesce(status IN ('completed', 'cancelled', 'pending', 'refunded'), false)
                THEN 'status_invalid' END], lambda r: r IS NOT NULL) AS failed_rules,
       (SELECT run_ts FROM run_clock) AS quarantined_at
FROM flagged WHERE NOT is_valid
