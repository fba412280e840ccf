-- uses chain
, active AS (
    SELECT DISTINCT seller_id, ref_year * 12 + ref_month - 1 AS pidx FROM completed
), islands AS (
    SELECT seller_id, pidx, pidx - row_number() OVER (PARTITION BY seller_id ORDER BY pidx) AS grp FROM active
), runs AS (
    SELECT seller_id, grp, count(*) AS len, min(pidx) AS start FROM islands GROUP BY ALL
), ranked AS (
    SELECT seller_id, len, start, sum(len) OVER (PARTITION BY seller_id) AS active_periods,
           row_number() OVER (PARTITION BY seller_id ORDER BY len DESC, start) AS rn
    FROM runs
)
SELECT seller_id, CAST(active_periods AS INTEGER) AS active_periods, CAST(len AS INTEGER) AS longest_streak,
       printf('%04d-%02d', start // 12, start % 12 + 1) AS streak_start
FROM ranked WHERE rn = 1
