-- One request per city for the settled day 2026-11-22 (today 2026-11-28, one day).
SELECT city_id, DATE '2026-11-22' AS start_date, DATE '2026-11-22' AS end_date,
       'https://archive-api.open-meteo.com/v1/archive?latitude=' || CAST(latitude AS VARCHAR)
       || '&longitude=' || CAST(longitude AS VARCHAR)
       || '&start_date=2026-11-22&end_date=2026-11-22'
       || '&daily=temperature_2m_max%2Ctemperature_2m_min%2Ctemperature_2m_mean%2Cprecipitation_sum%2Cwindspeed_10m_max'
       || '&timezone=UTC' AS url
FROM cities
