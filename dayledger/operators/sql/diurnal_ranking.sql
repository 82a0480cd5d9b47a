-- Cities by ascending mean diurnal range with a label and the scaled mean temperature.
WITH s AS (
  SELECT f.city_id, c.city_name, c.country,
         round(avg(f.temperature_2m_mean) + sign(avg(f.temperature_2m_mean)) * 5e-10, 2) AS avg_temp_mean,
         round(avg(f.temperature_2m_max - f.temperature_2m_min) + sign(avg(f.temperature_2m_max - f.temperature_2m_min)) * 5e-10, 2) AS avg_diurnal_range
  FROM facts f JOIN cities c ON f.city_id = c.city_id GROUP BY 1, 2, 3
), b AS (SELECT min(avg_temp_mean) AS lo, max(avg_temp_mean) AS hi FROM s)
SELECT CAST(row_number() OVER (ORDER BY avg_diurnal_range ASC NULLS LAST, city_id) AS INTEGER)
         AS position,
       city_id, city_name || ' (' || country || ')' AS label, avg_diurnal_range,
       CASE WHEN avg_temp_mean IS NULL THEN NULL WHEN hi = lo THEN 0.0
            ELSE (avg_temp_mean - lo) / (hi - lo) END AS temp_scaled
FROM s, b
