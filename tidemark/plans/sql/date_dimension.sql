-- uses chain
, span AS (
    SELECT min(sale_date) AS lo, max(sale_date) AS hi FROM gold
), days AS (
    SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS d FROM span
)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date, year(d) AS year, month(d) AS month,
       monthname(d) AS month_name, quarter(d) AS quarter, dayname(d) AS day_of_week
FROM days
