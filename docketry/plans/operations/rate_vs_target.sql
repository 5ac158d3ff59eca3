WITH minutes AS (
    SELECT hour + to_minutes(unnest(range(60))) AS window_start
    FROM (SELECT DISTINCT time_bucket(INTERVAL 1 HOUR, ts) AS hour FROM api_requests)
), counted AS (
    SELECT window_start, count(DISTINCT request_id) AS requests
    FROM minutes LEFT JOIN api_requests ON time_bucket(INTERVAL 1 MINUTE, ts) = window_start
    GROUP BY window_start
)
SELECT window_start, requests, requests / 60 AS observed_rps,
       if(enabled, intensity, 0)::INTEGER AS target_rps
FROM counted
ASOF LEFT JOIN (FROM (${setting_states}) WHERE setting = 'LOADGEN') ON window_start >= since
