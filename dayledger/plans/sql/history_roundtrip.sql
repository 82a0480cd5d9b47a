-- Exporting then restoring the facts gives the facts back.
SELECT city_id, observed_date, temperature_2m_max, temperature_2m_min, temperature_2m_mean, precipitation_sum, windspeed_10m_max FROM facts
