WITH requests AS (${requests})
SELECT time_bucket(INTERVAL 15 SECOND, moment) AS window_start, flow,
       count(*) FILTER (is_ok IS NULL) AS started,
       count(*) FILTER (is_ok) AS ok,
       count(*) FILTER (NOT is_ok) AS failed
FROM (
    SELECT ended_at AS moment, flow, is_ok FROM requests
    UNION ALL
    SELECT ts, flow, NULL FROM requests
)
GROUP BY window_start, flow
