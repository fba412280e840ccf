-- uses chain
, runs AS (
    SELECT * FROM stage_runs WHERE status <> 'UPSTREAM_FAILED'
), per_run AS (
    SELECT stage, run_id, count(*) AS attempts, arg_max(status, attempt) AS last_status
    FROM runs GROUP BY stage, run_id
), durations AS (
    SELECT stage, avg(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS avg_seconds,
           max(epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS max_seconds
    FROM runs WHERE status = 'SUCCESS' AND started_at IS NOT NULL AND ended_at IS NOT NULL GROUP BY stage
), per_stage AS (
    SELECT stage, count(*) AS attempts, count(*) FILTER (WHERE status = 'FAILED') AS failed_attempts,
           count(DISTINCT run_id) AS runs
    FROM runs GROUP BY stage
)
SELECT s.stage, s.attempts, s.failed_attempts, s.runs,
       (SELECT count(*) FROM per_run p WHERE p.stage = s.stage AND p.attempts > 1) AS retried_runs,
       (SELECT count(*) FROM per_run p WHERE p.stage = s.stage AND p.last_status = 'FAILED') AS failed_runs,
       d.avg_seconds, d.max_seconds
FROM per_stage s LEFT JOIN durations d USING (stage)
