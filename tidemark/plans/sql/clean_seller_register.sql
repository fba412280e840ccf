-- uses chain
SELECT seller_id, seller_name, state, created_on FROM sellers
