-- The verdict on every finite stored value for which the second provider has a finite one too.
WITH readings AS (
  SELECT *, translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id FROM second_source
  QUALIFY row_number() OVER (PARTITION BY id, observed_date ORDER BY published_at DESC, reading_id DESC) = 1
), f AS (
  SELECT *, translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id FROM facts
), late AS (
  SELECT f.city_id,
         count(*) FILTER (WHERE isfinite(f.temperature_2m_mean) AND isfinite(n.temperature_2m_mean) AND abs(f.temperature_2m_mean - n.temperature_2m_mean) <= 1.05)
         - count(*) FILTER (WHERE isfinite(f.temperature_2m_mean) AND isfinite(s.temperature_2m_mean) AND abs(f.temperature_2m_mean - s.temperature_2m_mean) <= 1.05) >= 10 AS late
  FROM f LEFT JOIN readings s ON s.id = f.id AND s.observed_date = f.observed_date
  LEFT JOIN readings n ON n.id = f.id AND n.observed_date = f.observed_date + 1
  GROUP BY 1
), pairs AS (
  SELECT f.city_id, f.observed_date, unnest([
    {'measure': 'temperature_2m_max', 'value': f.temperature_2m_max, 'second_value': r.temperature_2m_max, 'converted': (r.temperature_2m_max - 32) / 1.8, 'tolerance': 3.05},
    {'measure': 'temperature_2m_min', 'value': f.temperature_2m_min, 'second_value': r.temperature_2m_min, 'converted': (r.temperature_2m_min - 32) / 1.8, 'tolerance': 3.05},
    {'measure': 'temperature_2m_mean', 'value': f.temperature_2m_mean, 'second_value': r.temperature_2m_mean, 'converted': (r.temperature_2m_mean - 32) / 1.8, 'tolerance': 3.05},
    {'measure': 'precipitation_sum', 'value': f.precipitation_sum, 'second_value': r.precipitation_sum, 'converted': r.precipitation_sum, 'tolerance': 20.05},
    {'measure': 'windspeed_10m_max', 'value': f.windspeed_10m_max, 'second_value': r.windspeed_10m_max, 'converted': r.windspeed_10m_max * 3.6, 'tolerance': 6.05}]) AS p
  FROM f JOIN late USING (city_id) JOIN readings r ON r.id = f.id AND r.observed_date = f.observed_date + CASE WHEN late THEN 1 ELSE 0 END
)
SELECT city_id, observed_date, p.measure AS measure, p.value AS value, p.second_value AS second_value,
       CASE WHEN abs(p.value - p.converted) < abs(p.value - p.second_value) - 1e-9 AND abs(p.value - p.converted) <= p.tolerance THEN 'other_unit'
            WHEN abs(p.value - p.second_value) <= p.tolerance THEN 'agrees' ELSE 'differs' END AS verdict
FROM pairs WHERE isfinite(p.value) AND isfinite(p.second_value)
