-- One verdict per batch from the fourteen checks.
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
), named AS (
  SELECT batch_id, n,
         list_filter([CASE WHEN dup > 0 THEN 'unique_city_date' END,
                      CASE WHEN r1 > 0 THEN 'range_temperature_2m_max' END,
                      CASE WHEN r2 > 0 THEN 'range_temperature_2m_min' END,
                      CASE WHEN r3 > 0 THEN 'range_temperature_2m_mean' END,
                      CASE WHEN r4 > 0 THEN 'range_precipitation_sum' END,
                      CASE WHEN r5 > 0 THEN 'range_windspeed_10m_max' END,
                      CASE WHEN inv > 0 THEN 'max_not_below_min' END], lambda x: x IS NOT NULL) AS blocked,
         list_filter([CASE WHEN z1 / n > 0.1 THEN 'nulls_temperature_2m_max' END,
                      CASE WHEN z2 / n > 0.1 THEN 'nulls_temperature_2m_min' END,
                      CASE WHEN z3 / n > 0.1 THEN 'nulls_temperature_2m_mean' END,
                      CASE WHEN z4 / n > 0.1 THEN 'nulls_precipitation_sum' END,
                      CASE WHEN z5 / n > 0.1 THEN 'nulls_windspeed_10m_max' END,
                      CASE WHEN seen <> 10 THEN 'completeness_cities' END], lambda x: x IS NOT NULL) AS warned
  FROM b
)
SELECT batch_id, CAST(n AS BIGINT) AS row_count, len(blocked) = 0 AS passed,
       array_to_string(blocked, ', ') AS blocked_by, array_to_string(warned, ', ') AS warnings,
       CASE WHEN len(blocked) = 0 THEN 'ok' ELSE 'blocked by ' || array_to_string(blocked, ', ') END
         AS message
FROM named
