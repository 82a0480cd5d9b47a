-- Per city in the dimension: newest date and lag behind 2026-11-28.
SELECT c.city_id, l.latest, CAST(DATE '2026-11-28' - l.latest AS INTEGER) AS lag_days
FROM cities c
LEFT JOIN (SELECT city_id, max(observed_date) AS latest FROM facts GROUP BY 1) l
  ON c.city_id = l.city_id
