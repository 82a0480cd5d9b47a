-- Per request: the first usable attempt within four, or the fetch error text.
WITH a AS (
  SELECT *, error IS NULL AND coalesce(http_status = 200, false)
            AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT'
                         AND json_extract(body, '$.daily') IS NOT NULL END, false) AS ok
  FROM fetch_attempts WHERE attempt BETWEEN 1 AND 4
), r AS (
  SELECT request_id, min(city_id) AS city_id, min(window_start) AS window_start,
         min(window_end) AS window_end, min(attempt) FILTER (WHERE ok) AS first_ok,
         count(*) AS n, max(attempt) AS last_attempt
  FROM a GROUP BY request_id
)
SELECT r.request_id, r.city_id, r.window_start, r.window_end,
       CAST(coalesce(r.first_ok, r.n) AS INTEGER) AS attempts,
       (SELECT body FROM a WHERE a.request_id = r.request_id AND a.attempt = r.first_ok) AS body,
       CASE WHEN r.first_ok IS NULL THEN
         'failed to fetch ' || coalesce(c.city_name, '') || ' for ' || strftime(r.window_start, '%Y-%m-%d')
         || '..' || strftime(r.window_end, '%Y-%m-%d') || ' after ' || CAST(r.n AS VARCHAR)
         || ' attempts: ' || coalesce((SELECT error FROM a WHERE a.request_id = r.request_id
                                        AND a.attempt = r.last_attempt), 'unusable body') END AS error
FROM r LEFT JOIN cities c ON r.city_id = c.city_id
