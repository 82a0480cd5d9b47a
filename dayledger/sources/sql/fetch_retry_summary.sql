-- Per city: requests usable at once, after retries, or exhausted, and attempts spent.
WITH a AS (
  SELECT *, error IS NULL AND coalesce(http_status = 200, false)
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                         AND json_extract(body, '$.daily') IS NOT NULL END, false) AS ok
  FROM fetch_attempts WHERE attempt BETWEEN 1 AND 4
), r AS (
  SELECT request_id, min(city_id) AS city_id, min(attempt) FILTER (WHERE ok) AS first_ok,
         count(*) AS n
  FROM a GROUP BY request_id
)
SELECT city_id, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE first_ok = 1) AS BIGINT) AS first_try,
       CAST(count(*) FILTER (WHERE first_ok > 1) AS BIGINT) AS retried,
       CAST(count(*) FILTER (WHERE first_ok IS NULL) AS BIGINT) AS exhausted,
       CAST(sum(coalesce(first_ok, n)) AS BIGINT) AS attempts
FROM r GROUP BY city_id
