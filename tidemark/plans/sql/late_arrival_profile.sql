-- uses chain
, offs AS (
    SELECT seller_id, late_arriving,
           (year(sale_date) * 12 + month(sale_date)) - (ref_year * 12 + ref_month) AS off
    FROM silver
)
SELECT seller_id, count(*) AS rows, count(*) FILTER (WHERE late_arriving) AS late_rows,
       count(*) FILTER (WHERE late_arriving AND off < 0) AS before_period,
       count(*) FILTER (WHERE late_arriving AND off > 0) AS after_period,
       CAST(max(abs(off)) AS INTEGER) AS max_months_off
FROM offs GROUP BY seller_id HAVING count(*) FILTER (WHERE late_arriving) > 0
