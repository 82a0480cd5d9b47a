-- The exported CSV read back equals the facts without the load time.
SELECT city_id, observed_date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max FROM facts
