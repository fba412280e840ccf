-- uses chain
, last_sale AS (
    SELECT seller_id, max(sale_date) AS last_sale FROM completed GROUP BY seller_id
)
SELECT l.seller_id, d.seller_name, l.last_sale, CAST(current_date - l.last_sale AS INTEGER) AS days_inactive
FROM last_sale l LEFT JOIN seller_dim d USING (seller_id)
WHERE current_date - l.last_sale > 30
ORDER BY days_inactive DESC, seller_id
