-- uses chain
, months AS (
    SELECT seller_id, unnest(generate_series(min(ref_year * 12 + ref_month - 1), max(ref_year * 12 + ref_month - 1))) AS m
    FROM valid_files GROUP BY seller_id
)
SELECT m.seller_id, CAST(m.m // 12 AS INTEGER) AS ref_year, CAST(m.m % 12 + 1 AS INTEGER) AS ref_month,
       (SELECT count(*) FROM classified c WHERE c.seller_id = m.seller_id AND c.ref_year * 12 + c.ref_month - 1 = m.m) AS rejected_files
FROM months m
WHERE NOT EXISTS (SELECT 1 FROM valid_files v WHERE v.seller_id = m.seller_id AND v.ref_year * 12 + v.ref_month - 1 = m.m)
