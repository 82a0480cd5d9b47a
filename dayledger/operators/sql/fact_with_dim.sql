-- Facts joined to their city's attributes; unknown cities drop out.
SELECT f.city_id, f.observed_date, f.temperature_2m_max, f.temperature_2m_min,
       f.temperature_2m_mean, f.precipitation_sum, f.windspeed_10m_max,
       c.city_name, c.country, c.latitude, c.longitude
FROM facts f JOIN cities c ON f.city_id = c.city_id
