-- Each key's versions: the stored row, then every applied batch that changed a value.
WITH parsed AS (
  SELECT l.*, CASE WHEN regexp_full_match(observed_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                   THEN CAST(try_strptime(observed_date, '%Y-%m-%d') AS DATE) END AS d
  FROM landed_rows l
), gate AS (
  SELECT batch_id
  FROM parsed GROUP BY batch_id
  HAVING count(*) = count(DISTINCT (city_id, observed_date))
     AND count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND (isnan(temperature_2m_max) OR temperature_2m_max < -60.0 OR temperature_2m_max > 60.0)) = 0
     AND count(*) FILTER (WHERE temperature_2m_min IS NOT NULL AND (isnan(temperature_2m_min) OR temperature_2m_min < -70.0 OR temperature_2m_min > 50.0)) = 0
     AND count(*) FILTER (WHERE temperature_2m_mean IS NOT NULL AND (isnan(temperature_2m_mean) OR temperature_2m_mean < -65.0 OR temperature_2m_mean > 55.0)) = 0
     AND count(*) FILTER (WHERE precipitation_sum IS NOT NULL AND (isnan(precipitation_sum) OR precipitation_sum < 0.0 OR precipitation_sum > 500.0)) = 0
     AND count(*) FILTER (WHERE windspeed_10m_max IS NOT NULL AND (isnan(windspeed_10m_max) OR windspeed_10m_max < 0.0 OR windspeed_10m_max > 200.0)) = 0
     AND count(*) FILTER (WHERE temperature_2m_max < temperature_2m_min AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min)) = 0
     AND count(*) FILTER (WHERE city_id IS NULL OR d IS NULL) = 0
     AND count(*) = count(DISTINCT (city_id, d))
), rows AS (
  SELECT city_id, observed_date, NULL::BIGINT AS from_batch, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max FROM facts
  UNION ALL
  SELECT city_id, d, batch_id, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max FROM parsed WHERE batch_id IN (SELECT batch_id FROM gate)
), changed AS (
  SELECT * FROM rows
  WINDOW w AS (PARTITION BY city_id, observed_date ORDER BY from_batch NULLS FIRST)
  QUALIFY row_number() OVER w = 1 OR row(temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max) IS DISTINCT FROM lag(row(temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max)) OVER w
)
SELECT city_id, observed_date, CAST(row_number() OVER w AS INTEGER) AS version, from_batch, lead(from_batch) OVER w AS to_batch, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max
FROM changed WINDOW w AS (PARTITION BY city_id, observed_date ORDER BY from_batch NULLS FIRST)
