SELECT service, window_start, count(*) AS requests, count(*) FILTER (status >= 500) AS errors
FROM (
    SELECT service, status,
           time_bucket(INTERVAL 1 MINUTE, ts) - to_minutes(unnest(range(5))) AS window_start
    FROM (${log_requests})
)
GROUP BY service, window_start
HAVING errors >= 3 AND 10 * errors >= requests
