-- Keys landed by more than one batch, with the number of distinct value tuples.
WITH r AS (
  SELECT batch_id, city_id,
         CASE WHEN regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(observed_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum,
         windspeed_10m_max
  FROM landed_rows
)
SELECT city_id, d AS observed_date,
       CAST(count(DISTINCT batch_id) AS BIGINT) AS batches,
       CAST(count(DISTINCT (temperature_2m_max, temperature_2m_min, temperature_2m_mean,
                            precipitation_sum, windspeed_10m_max)) AS BIGINT) AS versions,
       min(batch_id) AS first_batch, max(batch_id) AS last_batch
FROM r WHERE city_id IS NOT NULL AND d IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT batch_id) > 1
