-- uses chain
, top AS (
    SELECT seller_id, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue
    FROM completed GROUP BY seller_id ORDER BY total_revenue DESC, seller_id LIMIT 5
)
SELECT t.seller_id, d.seller_name, t.total_revenue
FROM top t LEFT JOIN seller_dim d USING (seller_id) ORDER BY total_revenue DESC, seller_id
