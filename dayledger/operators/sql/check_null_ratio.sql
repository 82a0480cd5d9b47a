-- Warning check per batch and measure: at most 10% nulls.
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
SELECT batch_id, 8 AS position, 'nulls_temperature_2m_max' AS name, z1 / n <= 0.1 AS passed, false AS blocking,
       CAST(z1 AS VARCHAR) || ' nulls (' || printf('%.1f', z1 / n * 100) || '%), tolerance 10%' AS detail, CAST(z1 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 9 AS position, 'nulls_temperature_2m_min' AS name, z2 / n <= 0.1 AS passed, false AS blocking,
       CAST(z2 AS VARCHAR) || ' nulls (' || printf('%.1f', z2 / n * 100) || '%), tolerance 10%' AS detail, CAST(z2 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 10 AS position, 'nulls_temperature_2m_mean' AS name, z3 / n <= 0.1 AS passed, false AS blocking,
       CAST(z3 AS VARCHAR) || ' nulls (' || printf('%.1f', z3 / n * 100) || '%), tolerance 10%' AS detail, CAST(z3 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 11 AS position, 'nulls_precipitation_sum' AS name, z4 / n <= 0.1 AS passed, false AS blocking,
       CAST(z4 AS VARCHAR) || ' nulls (' || printf('%.1f', z4 / n * 100) || '%), tolerance 10%' AS detail, CAST(z4 AS BIGINT) AS failing_rows FROM b
UNION ALL
SELECT batch_id, 12 AS position, 'nulls_windspeed_10m_max' AS name, z5 / n <= 0.1 AS passed, false AS blocking,
       CAST(z5 AS VARCHAR) || ' nulls (' || printf('%.1f', z5 / n * 100) || '%), tolerance 10%' AS detail, CAST(z5 AS BIGINT) AS failing_rows FROM b
)
