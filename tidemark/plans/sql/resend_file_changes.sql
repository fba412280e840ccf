-- uses chain
, pairs AS (
    SELECT o.file_name AS original_file, r.file_name AS resend_file
    FROM valid_files o JOIN valid_files r
      ON r.file_name = regexp_replace(o.file_name, '\.csv$', '') || '_v2.csv'
), orig AS (
    SELECT DISTINCT p.resend_file, s.order_id, s.product_id, s.quantity, s.amount, s.discount, s.status, s.sale_date
    FROM pairs p JOIN sale_rows s ON s.file_name = p.original_file
), resend AS (
    SELECT DISTINCT p.resend_file, s.order_id, s.product_id, s.quantity, s.amount, s.discount, s.status, s.sale_date
    FROM pairs p JOIN sale_rows s ON s.file_name = p.resend_file
), counts AS (
    SELECT p.resend_file,
        (SELECT count(*) FROM orig o WHERE o.resend_file = p.resend_file) AS original_lines,
        (SELECT count(*) FROM resend r WHERE r.resend_file = p.resend_file) AS resend_lines,
        (SELECT count(*) FROM (SELECT * EXCLUDE (resend_file) FROM orig o WHERE o.resend_file = p.resend_file
                               EXCEPT SELECT * EXCLUDE (resend_file) FROM resend r WHERE r.resend_file = p.resend_file)) AS removed_lines,
        (SELECT count(*) FROM (SELECT * EXCLUDE (resend_file) FROM resend r WHERE r.resend_file = p.resend_file
                               EXCEPT SELECT * EXCLUDE (resend_file) FROM orig o WHERE o.resend_file = p.resend_file)) AS added_lines,
        p.original_file
    FROM pairs p
)
SELECT resend_file AS file_name, original_file, original_lines, resend_lines, removed_lines, added_lines FROM counts
