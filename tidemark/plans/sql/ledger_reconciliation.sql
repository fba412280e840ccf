-- uses chain
, per_file AS (
    SELECT file_name, count(DISTINCT processed_at) AS times_recorded,
           arg_max(row_count, processed_at) AS ledger_rows
    FROM load_ledger GROUP BY file_name
), current_lines AS (
    SELECT file_name, count(*) AS lines FROM sale_rows GROUP BY file_name
), joined AS (
    SELECT p.file_name, p.times_recorded,
           EXISTS (SELECT 1 FROM landing_files l WHERE l.file_name = p.file_name) AS in_folder,
           p.ledger_rows, c.lines
    FROM per_file p LEFT JOIN current_lines c USING (file_name)
)
SELECT file_name, times_recorded, in_folder, ledger_rows,
       CASE WHEN in_folder THEN coalesce(lines, 0) END AS current_rows
FROM joined
WHERE times_recorded > 1 OR NOT in_folder OR ledger_rows <> coalesce(lines, 0)
