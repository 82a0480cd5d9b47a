-- Keys held only by landed batches that the gate or a key constraint kept out of the facts.
WITH parsed AS (
  SELECT l.*, CASE WHEN regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(observed_date, '%Y-%m-%d') AS DATE) END AS d
  FROM landed_rows l
), broken AS (
  SELECT DISTINCT batch_id FROM parsed
  WHERE city_id IS NULL OR d IS NULL
     OR isnan(temperature_2m_max) OR temperature_2m_max NOT BETWEEN -60 AND 60
     OR isnan(temperature_2m_min) OR temperature_2m_min NOT BETWEEN -70 AND 50
     OR isnan(temperature_2m_mean) OR temperature_2m_mean NOT BETWEEN -65 AND 55
     OR isnan(precipitation_sum) OR precipitation_sum NOT BETWEEN 0 AND 500
     OR isnan(windspeed_10m_max) OR windspeed_10m_max NOT BETWEEN 0 AND 200
     OR temperature_2m_max < temperature_2m_min
  UNION
  SELECT batch_id FROM parsed GROUP BY batch_id, city_id, observed_date HAVING count(*) > 1
)
SELECT city_id, d AS observed_date, count(DISTINCT batch_id) AS batches,
       max(batch_id) AS last_batch
FROM parsed p
WHERE city_id IS NOT NULL AND d IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM facts f WHERE f.city_id = p.city_id AND f.observed_date = p.d)
GROUP BY city_id, d
HAVING bool_and(batch_id IN (SELECT batch_id FROM broken))
