-- Newest observation date over all facts.
SELECT max(observed_date) AS latest FROM facts
