-- Blocking check per batch and measure: values inside inclusive bounds.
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
SELECT batch_id, 3 AS position, 'range_temperature_2m_max' AS name, r1 = 0 AS passed, true AS blocking,
       'expected -60.0 to 60.0; ' || CAST(r1 AS VARCHAR) || ' rows outside' AS detail, CAST(r1 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 4 AS position, 'range_temperature_2m_min' AS name, r2 = 0 AS passed, true AS blocking,
       'expected -70.0 to 50.0; ' || CAST(r2 AS VARCHAR) || ' rows outside' AS detail, CAST(r2 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 5 AS position, 'range_temperature_2m_mean' AS name, r3 = 0 AS passed, true AS blocking,
       'expected -65.0 to 55.0; ' || CAST(r3 AS VARCHAR) || ' rows outside' AS detail, CAST(r3 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 6 AS position, 'range_precipitation_sum' AS name, r4 = 0 AS passed, true AS blocking,
       'expected 0.0 to 500.0; ' || CAST(r4 AS VARCHAR) || ' rows outside' AS detail, CAST(r4 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 7 AS position, 'range_windspeed_10m_max' AS name, r5 = 0 AS passed, true AS blocking,
       'expected 0.0 to 200.0; ' || CAST(r5 AS VARCHAR) || ' rows outside' AS detail, CAST(r5 AS BIGINT) AS failing_rows FROM b
)
