-- The five newest runs, newest first.
SELECT CAST(row_number() OVER (ORDER BY started_at DESC, run_id) AS INTEGER) AS position,
       run_id, started_at, status, rows_loaded,
       CASE WHEN quality_passed THEN 'pass' ELSE 'FAIL' END AS quality
FROM runs ORDER BY started_at DESC, run_id LIMIT 5
