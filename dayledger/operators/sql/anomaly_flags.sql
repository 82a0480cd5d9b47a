-- Landed mean temperatures in range but over 4 deviations from the city's month baseline.
WITH base AS (
  SELECT city_id, month(observed_date) AS m, count(*) AS n, avg(temperature_2m_mean) AS mean,
         stddev_samp(temperature_2m_mean) AS std
  FROM facts WHERE temperature_2m_mean IS NOT NULL AND NOT isnan(temperature_2m_mean)
  GROUP BY 1, 2
), rows AS (
  SELECT batch_id, city_id,
         CASE WHEN regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN CAST(try_strptime(observed_date, '%Y-%m-%d') AS DATE) END AS d,
         temperature_2m_mean AS value
  FROM landed_rows
)
SELECT r.batch_id, r.city_id, r.d AS observed_date, r.value,
       (r.value - b.mean) / b.std AS z
FROM rows r JOIN base b ON r.city_id = b.city_id AND month(r.d) = b.m
WHERE r.city_id IS NOT NULL AND r.d IS NOT NULL AND r.value IS NOT NULL
  AND NOT isnan(r.value) AND r.value BETWEEN -65 AND 55
  AND b.n >= 30 AND b.std > 0 AND abs((r.value - b.mean) / b.std) > 4
