-- uses chain
SELECT dayname(sale_date) AS day_of_week, count(*) AS rows, CAST(round(sum(amount), 2) AS DOUBLE) AS total_revenue
FROM completed GROUP BY 1
