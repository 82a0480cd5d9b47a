-- Dimension changes refused for a missing required value.
SELECT feed_seq, city_id,
       CASE WHEN city_id IS NULL THEN 'null_city_id' WHEN city_name IS NULL THEN 'null_city_name'
            WHEN country IS NULL THEN 'null_country' WHEN latitude IS NULL THEN 'null_latitude'
            ELSE 'null_longitude' END AS reason
FROM city_feed
WHERE city_id IS NULL OR city_name IS NULL OR country IS NULL OR latitude IS NULL
   OR longitude IS NULL
