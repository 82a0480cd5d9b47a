-- Days from the newest observation to 2026-11-28.
SELECT CAST(DATE '2026-11-28' - max(observed_date) AS INTEGER) AS freshness FROM facts
