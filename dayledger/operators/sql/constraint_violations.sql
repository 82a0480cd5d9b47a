-- Landed rows that would break the fact table's constraints, counted per reason.
WITH r AS (
  SELECT batch_id, city_id, observed_date,
         CASE WHEN city_id IS NULL THEN 'null_key'
              WHEN NOT coalesce(regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                   OR try_strptime(observed_date, '%Y-%m-%d') IS NULL THEN 'invalid_date' END AS reason0
  FROM landed_rows
), g AS (
  SELECT batch_id, city_id, observed_date, reason0, count(*) AS rows FROM r GROUP BY ALL
)
SELECT batch_id, city_id, observed_date,
       coalesce(reason0, CASE WHEN rows > 1 THEN 'repeated_key' END) AS reason,
       CAST(rows AS BIGINT) AS rows
FROM g WHERE coalesce(reason0, CASE WHEN rows > 1 THEN 'repeated_key' END) IS NOT NULL
