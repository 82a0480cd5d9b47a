-- Landed rows dated outside the window of their batch's newest run.
WITH w AS (
  SELECT batch_id, target_start, target_end,
         row_number() OVER (PARTITION BY batch_id ORDER BY started_at DESC, run_id) AS rn
  FROM runs WHERE batch_id IS NOT NULL
), r AS (
  SELECT batch_id, city_id,
         CASE WHEN regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(observed_date, '%Y-%m-%d') AS DATE) END AS d
  FROM landed_rows
)
SELECT r.batch_id, r.city_id, r.d AS observed_date,
       CAST(CASE WHEN r.d < w.target_start THEN r.d - w.target_start
                 ELSE r.d - w.target_end END AS INTEGER) AS offset_days
FROM r JOIN w ON r.batch_id = w.batch_id AND w.rn = 1
WHERE r.d IS NOT NULL AND (r.d < w.target_start OR r.d > w.target_end)
