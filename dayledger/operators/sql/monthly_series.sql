-- Month-ordered mean temperature per city name.
SELECT c.city_name, CAST(date_trunc('month', f.observed_date) AS DATE) AS month,
       round(avg(f.temperature_2m_mean) + sign(avg(f.temperature_2m_mean)) * 5e-10, 2) AS avg_temp_mean
FROM facts f JOIN cities c ON f.city_id = c.city_id
GROUP BY f.city_id, c.city_name, 2
