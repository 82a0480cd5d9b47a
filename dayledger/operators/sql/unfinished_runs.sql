-- Runs that never finished, and whether a later run of the same batch finished.
SELECT r.run_id, r.batch_id, r.started_at,
       EXISTS (SELECT 1 FROM runs o WHERE o.batch_id = r.batch_id
               AND o.finished_at IS NOT NULL AND o.started_at > r.started_at) AS resolved
FROM runs r WHERE r.finished_at IS NULL
