-- Runs of at least three days above the city's own 90th percentile for the time of year.
WITH d AS (
  SELECT city_id, observed_date, temperature_2m_max AS v,
         dayofyear(observed_date) - CASE WHEN year(observed_date) % 4 = 0 AND dayofyear(observed_date) >= 60 THEN 1 ELSE 0 END AS n
  FROM facts WHERE isfinite(temperature_2m_max)
), t AS (
  SELECT a.city_id, a.n, list_sort(list(b.v)) AS near
  FROM (SELECT DISTINCT city_id, n FROM d) a JOIN d b ON a.city_id = b.city_id
   AND least(abs(a.n - b.n), 365 - abs(a.n - b.n)) <= 7
  GROUP BY 1, 2
), hot AS (
  SELECT d.*, near[(len(near) * 90 + 99) // 100] AS threshold FROM d JOIN t USING (city_id, n)
  WHERE d.v > near[(len(near) * 90 + 99) // 100]
), runs AS (
  SELECT *, observed_date - CAST(row_number() OVER (PARTITION BY city_id ORDER BY observed_date) AS INTEGER) AS run FROM hot
)
SELECT city_id, min(observed_date) AS start_date, max(observed_date) AS end_date, CAST(count(*) AS INTEGER) AS days,
       max(v) AS peak, sum(v - threshold) AS excess
FROM runs GROUP BY city_id, run HAVING count(*) >= 3
