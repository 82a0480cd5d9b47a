-- The dimension after applying the valid feed: the highest feed_seq wins per city id.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY feed_seq DESC) AS rn
  FROM city_feed
  WHERE city_id IS NOT NULL AND city_name IS NOT NULL AND country IS NOT NULL
    AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT city_id, city_name, country, latitude, longitude FROM v WHERE rn = 1
UNION ALL
SELECT city_id, city_name, country, latitude, longitude FROM cities c
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.city_id = c.city_id)
