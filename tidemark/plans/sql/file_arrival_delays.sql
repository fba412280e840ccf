-- uses chain
SELECT file_name, ref_year, ref_month, landed_at,
       CAST(floor((epoch_us(landed_at) - epoch_us(make_timestamp(
           ref_year + CASE WHEN ref_month = 12 THEN 1 ELSE 0 END, ref_month % 12 + 1, 1, 0, 0, 0))) / 86400000000) AS INTEGER)
       AS days_after_period
FROM valid_files
