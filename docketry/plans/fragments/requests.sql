-- Each request once, with whether it was ok, its duration if that is usable, and its end.
SELECT DISTINCT *,
       coalesce(status BETWEEN 200 AND 299, false) AS is_ok,
       CASE WHEN duration_ms >= 0 THEN duration_ms END AS usable_ms,
       ts + to_milliseconds(coalesce(usable_ms, 0)) AS ended_at
FROM api_requests
