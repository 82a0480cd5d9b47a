-- Every landed row that breaks a blocking rule, with the rule names in order.
WITH r AS (
  SELECT l.*, count(*) OVER (PARTITION BY batch_id, city_id, observed_date) AS copies
  FROM landed_rows l
), named AS (
  SELECT batch_id, city_id, observed_date,
         list_filter([CASE WHEN copies > 1 THEN 'duplicate' END,
           CASE WHEN temperature_2m_max IS NOT NULL AND (isnan(temperature_2m_max) OR temperature_2m_max < -60.0 OR temperature_2m_max > 60.0) THEN 'range_temperature_2m_max' END,
           CASE WHEN temperature_2m_min IS NOT NULL AND (isnan(temperature_2m_min) OR temperature_2m_min < -70.0 OR temperature_2m_min > 50.0) THEN 'range_temperature_2m_min' END,
           CASE WHEN temperature_2m_mean IS NOT NULL AND (isnan(temperature_2m_mean) OR temperature_2m_mean < -65.0 OR temperature_2m_mean > 55.0) THEN 'range_temperature_2m_mean' END,
           CASE WHEN precipitation_sum IS NOT NULL AND (isnan(precipitation_sum) OR precipitation_sum < 0.0 OR precipitation_sum > 500.0) THEN 'range_precipitation_sum' END,
           CASE WHEN windspeed_10m_max IS NOT NULL AND (isnan(windspeed_10m_max) OR windspeed_10m_max < 0.0 OR windspeed_10m_max > 200.0) THEN 'range_windspeed_10m_max' END,
           CASE WHEN temperature_2m_max < temperature_2m_min AND NOT isnan(temperature_2m_max) AND NOT isnan(temperature_2m_min) THEN 'max_not_below_min' END],
           lambda x: x IS NOT NULL) AS reasons
  FROM r
)
SELECT batch_id, city_id, observed_date, reasons FROM named WHERE len(reasons) > 0
