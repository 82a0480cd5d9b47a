-- Unknown city ids in landed rows, the one city each can stand for, and their rows.
WITH c AS (
  SELECT *, translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id,
         translate(trim(city_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name FROM cities
), l AS (
  SELECT *, translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS id,
         translate(trim(city_name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS name FROM landed_rows
  WHERE city_id IS NULL OR city_id NOT IN (SELECT city_id FROM cities)
), by_id AS (
  SELECT id, min(city_id) AS city_id FROM c GROUP BY id HAVING count(*) = 1
), by_place AS (
  SELECT latitude, longitude, name, min(city_id) AS city_id FROM c
  WHERE NOT isnan(latitude) AND NOT isnan(longitude) GROUP BY ALL HAVING count(*) = 1
)
SELECT l.city_id, coalesce(i.city_id, p.city_id) AS match, count(*) AS rows
FROM l LEFT JOIN by_id i ON l.id = i.id
LEFT JOIN by_place p ON l.latitude = p.latitude AND l.longitude = p.longitude AND l.name = p.name
GROUP BY 1, 2
