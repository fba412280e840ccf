-- uses chain
, active AS (
    SELECT DISTINCT seller_id, ref_year * 12 + ref_month - 1 AS pidx FROM completed
), cohorts AS (
    SELECT seller_id, min(pidx) AS cohort FROM active GROUP BY seller_id
), sizes AS (
    SELECT cohort, count(*) AS cohort_sellers FROM cohorts GROUP BY cohort
), grid AS (
    SELECT s.cohort, s.cohort_sellers, k.months_since
    FROM sizes s, LATERAL (SELECT unnest(range(0, (SELECT max(pidx) FROM active) - s.cohort + 1)) AS months_since) k
), hits AS (
    SELECT c.cohort, a.pidx - c.cohort AS months_since, count(*) AS active_sellers
    FROM active a JOIN cohorts c USING (seller_id) GROUP BY ALL
)
SELECT CAST(g.cohort // 12 AS INTEGER) AS cohort_year, CAST(g.cohort % 12 + 1 AS INTEGER) AS cohort_month,
       CAST(g.months_since AS INTEGER) AS months_since, g.cohort_sellers,
       coalesce(h.active_sellers, 0) AS active_sellers,
       CASE WHEN (g.cohort_sellers) = 0 THEN NULL ELSE CAST((CAST(coalesce(h.active_sellers, 0) AS HUGEINT) * 20000 + (g.cohort_sellers)) // (2 * (g.cohort_sellers)) AS DOUBLE) / 100 END AS retention_pct
FROM grid g LEFT JOIN hits h USING (cohort, months_since)
