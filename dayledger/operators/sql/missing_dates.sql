-- Per city in the dimension, every date 2023-01-01..2026-11-22 without a fact row.
SELECT c.city_id, CAST(d.d AS DATE) AS missing_date
FROM cities c
CROSS JOIN (SELECT unnest(generate_series(DATE '2023-01-01', DATE '2026-11-22',
                                          INTERVAL 1 DAY)) AS d) d
WHERE NOT EXISTS (SELECT 1 FROM facts f
                  WHERE f.city_id = c.city_id AND f.observed_date = CAST(d.d AS DATE))
