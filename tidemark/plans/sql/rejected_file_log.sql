-- uses chain
SELECT file_name AS filename, outcome AS rejection_reason, (SELECT run_ts FROM run_clock) AS rejected_at FROM classified WHERE outcome <> 'valid'
