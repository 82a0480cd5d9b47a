-- City ids in facts or dimension, whether the dimension has them and their fact rows.
WITH ids AS (SELECT city_id FROM facts UNION SELECT city_id FROM cities)
SELECT i.city_id,
       EXISTS (SELECT 1 FROM cities c WHERE c.city_id = i.city_id) AS in_cities,
       CAST((SELECT count(*) FROM facts f WHERE f.city_id = i.city_id) AS BIGINT) AS fact_rows
FROM ids i
