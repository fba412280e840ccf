-- uses chain
SELECT _seller_id, _ref_year, _ref_month, count(*) AS total_rows FROM bronze GROUP BY ALL ORDER BY ALL
