-- Blocking check per batch: maximum temperature never below minimum.
WITH b AS (
  SELECT batch_id, count(*) AS n,
         count(*) - count(DISTINCT (city_id, observed_date)) AS dup,
         count(*) FILTER (WHERE temperature_2m_max IS NOT NULL AND (isnan(temperature_2m_max) OR temperature_2m_max < -60.0 OR temperature_2m_max > 60.0)) AS r1,
         count(*) FILTER (WHERE temperature_2m_min IS NOT NULL AND (isnan(temperature_2m_min) OR temperature_2m_min < -70.0 OR temperature_2m_min > 50.0)) AS r2,
         count(*) FILTER (WHERE temperature_2m_mean IS NOT NULL AND (isnan(temperature_2m_mean) OR temperature_2m_mean < -65.0 OR temperature_2m_mean > 55.0)) AS r3,
         count(*) FILTER (WHERE precipitation_sum IS NOT NULL AND (isnan(precipitation_sum) OR precipitation_sum < 0.0 OR precipitation_sum > 500.0)) AS r4,
         count(*) FILTER (WHERE windspeed_10m_max IS NOT NULL AND (isnan(windspeed_10m_max) OR windspeed_10m_max < 0.0 OR windspeed_10m_max > 200.0)) AS r5,
         count(*) FILTER (WHERE temperature_2m_max IS NULL) AS z1,
         count(*) FILTER (WHERE temperature_2m_min IS NULL) AS z2,
         count(*) FILTER (WHERE temperature_2m_mean IS NULL) AS z3,
         count(*) FILTER (WHERE precipitation_sum IS NULL) AS z4,
         count(*) FILTER (WHERE windspeed_10m_max IS NULL) AS z5,
         count(*) FILTER (WHERE temperature_2m_max < temperature_2m_min AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min)) AS inv,
         count(DISTINCT {'c': city_id}) AS seen
  FROM landed_rows GROUP BY batch_id
)
SELECT batch_id, name, passed, blocking, detail, failing_rows FROM (
SELECT batch_id, 13 AS position, 'max_not_below_min' AS name, inv = 0 AS passed, true AS blocking,
       CAST(inv AS VARCHAR) || ' rows where max temperature is below min' AS detail, CAST(inv AS BIGINT) AS failing_rows FROM b
)
