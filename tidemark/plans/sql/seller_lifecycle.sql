-- uses chain
, per AS (
    SELECT seller_id, min(ref_year * 12 + ref_month - 1) AS f, max(ref_year * 12 + ref_month - 1) AS l,
           count(DISTINCT (ref_year, ref_month)) AS periods,
           coalesce(sum(amount) FILTER (WHERE status = 'completed'), 0) AS rev
    FROM gold GROUP BY seller_id
)
SELECT p.seller_id,
       printf('%04d-%02d', p.f // 12, p.f % 12 + 1) AS first_period,
       printf('%04d-%02d', p.l // 12, p.l % 12 + 1) AS last_period,
       p.periods, CAST(round(p.rev, 2) AS DOUBLE) AS completed_revenue, d.is_unregistered
FROM per p LEFT JOIN seller_dim d USING (seller_id)
