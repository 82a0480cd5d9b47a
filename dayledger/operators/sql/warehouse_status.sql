-- Fact rows, dimension rows and the newest date.
SELECT (SELECT CAST(count(*) AS BIGINT) FROM facts) AS fact_rows,
       (SELECT CAST(count(*) AS BIGINT) FROM cities) AS cities,
       (SELECT max(observed_date) FROM facts) AS latest
