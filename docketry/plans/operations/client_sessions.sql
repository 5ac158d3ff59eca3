WITH marked AS (
    SELECT *,
           coalesce(ts > INTERVAL 300 SECOND
                         + lag(ts) OVER (PARTITION BY client_addr ORDER BY ts, request_id), true)
               AS begins
    FROM (${requests})
    WHERE client_addr IS NOT NULL
), numbered AS (
    SELECT *,
           count(*) FILTER (begins) OVER (PARTITION BY client_addr ORDER BY ts, request_id) AS nth
    FROM marked
)
SELECT client_addr, min(ts) AS session_start, max(ts) AS session_end, count(*) AS requests,
       count(*) FILTER (flow IN ('createCase', 'changeStatus', 'addNote')) AS writes,
       count(*) FILTER (NOT is_ok) AS failed,
       count(DISTINCT case_id) AS cases_touched,
       first(flow ORDER BY ts, request_id) AS first_flow
FROM numbered
GROUP BY client_addr, nth
