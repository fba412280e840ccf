-- uses chain
, spans AS (
  SELECT seller_id, min(12 * ref_year + ref_month) AS first_period, max(12 * ref_year + ref_month) AS last_period
  FROM gold GROUP BY seller_id
)
SELECT if(last_period > first_period, 'Recorrente', 'Novo') AS tipo, count(*) AS quantidade FROM spans GROUP BY ALL
