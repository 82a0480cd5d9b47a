-- Runs of consecutive missing days inside each city's own history.
WITH d AS (SELECT DISTINCT city_id, observed_date FROM facts),
p AS (SELECT city_id, observed_date,
             lag(observed_date) OVER (PARTITION BY city_id ORDER BY observed_date) AS prev
      FROM d)
SELECT city_id, CAST(prev + 1 AS DATE) AS gap_start, CAST(observed_date - 1 AS DATE) AS gap_end,
       CAST(observed_date - prev - 1 AS INTEGER) AS days
FROM p WHERE observed_date - prev > 1
