-- uses chain
SELECT
    (SELECT count(*) FROM flagged) AS rows_in,
    (SELECT count(*) FROM flagged WHERE NOT is_valid) AS rejected,
    (SELECT count(*) FROM valid_rows) - (SELECT count(*) FROM silver) AS duplicates,
    (SELECT count(*) FROM silver) AS kept,
    (SELECT count(*) FROM silver WHERE late_arriving) AS late,
    (SELECT count(*) FROM silver WHERE status = 'completed') AS completed
