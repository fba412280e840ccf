-- uses chain
SELECT file_name, seller_id, ref_year, ref_month FROM parsed
