-- Per key of the newest acceptable batch: insert, update or same.
WITH b AS (SELECT max(batch_id) AS b FROM landed_rows),
batch AS (
  SELECT l.*, CASE WHEN regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(observed_date, '%Y-%m-%d') AS DATE) END AS d
  FROM landed_rows l WHERE batch_id = (SELECT b FROM b)
), ok AS (
  SELECT count(*) FILTER (WHERE city_id IS NULL OR d IS NULL) = 0
         AND count(*) = count(DISTINCT (city_id, d)) AS ok
  FROM batch
), incoming AS (
  SELECT city_id, d AS observed_date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max FROM batch WHERE (SELECT ok FROM ok)
), result AS (
  SELECT city_id, observed_date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max FROM incoming
  UNION ALL
  SELECT f.city_id, f.observed_date, f.temperature_2m_max, f.temperature_2m_min, f.temperature_2m_mean, f.precipitation_sum, f.windspeed_10m_max FROM facts f
  WHERE NOT EXISTS (SELECT 1 FROM incoming i WHERE i.city_id = f.city_id
                    AND i.observed_date = f.observed_date)
)
SELECT i.city_id, i.observed_date,
       CASE WHEN f.city_id IS NULL THEN 'insert'
            WHEN i.temperature_2m_max IS DISTINCT FROM f.temperature_2m_max OR i.temperature_2m_min IS DISTINCT FROM f.temperature_2m_min OR i.temperature_2m_mean IS DISTINCT FROM f.temperature_2m_mean OR i.precipitation_sum IS DISTINCT FROM f.precipitation_sum OR i.windspeed_10m_max IS DISTINCT FROM f.windspeed_10m_max THEN 'update'
            ELSE 'same' END AS change
FROM incoming i LEFT JOIN facts f ON i.city_id = f.city_id AND i.observed_date = f.observed_date
