-- Monthly rollup after loading the newest landed batch.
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
SELECT r.city_id, c.city_name, c.country, CAST(date_trunc('month', r.observed_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS days_observed,
       round(avg(r.temperature_2m_mean) + sign(avg(r.temperature_2m_mean)) * 5e-10, 2) AS avg_temp_mean,
       round(max(r.temperature_2m_max) + sign(max(r.temperature_2m_max)) * 5e-10, 2) AS max_temp,
       round(min(r.temperature_2m_min) + sign(min(r.temperature_2m_min)) * 5e-10, 2) AS min_temp,
       round(sum(r.precipitation_sum) + sign(sum(r.precipitation_sum)) * 5e-10, 2) AS total_precipitation,
       round(avg(r.windspeed_10m_max) + sign(avg(r.windspeed_10m_max)) * 5e-10, 2) AS avg_max_windspeed
FROM result r JOIN cities c ON r.city_id = c.city_id
GROUP BY 1, 2, 3, 4
