-- Per city and calendar month: count, mean and sample deviation of mean temperatures.
SELECT city_id, CAST(month(observed_date) AS INTEGER) AS month_of_year,
       CAST(count(*) AS BIGINT) AS n, avg(temperature_2m_mean) AS mean,
       CASE WHEN count(*) >= 2 THEN stddev_samp(temperature_2m_mean) END AS std
FROM facts
WHERE temperature_2m_mean IS NOT NULL AND NOT isnan(temperature_2m_mean)
GROUP BY 1, 2
