WITH routed AS (
    SELECT *,
           method || ' ' || regexp_replace(path, '^/api', '') AS route,
           string_split(url[length(path) + 2:], '&') AS parameters
    FROM (${log_requests})
)
SELECT line_id, l.service, ts IS NOT NULL AS parsed, client_addr, ts, method, path, status, bytes,
       user_agent,
       CASE
           WHEN route IN ('GET /dashboard', 'GET /cases/stats') THEN 'dashboard'
           WHEN route = 'GET /cases' THEN
               if(len([p FOR p IN parameters IF p LIKE 'q=_%']) > 0, 'search', 'browseQueue')
           WHEN route SIMILAR TO 'GET /(cases|documents/case)/[^/]+' THEN 'openCase'
           WHEN route IN ('POST /cases', 'POST /documents/validate') THEN 'createCase'
           WHEN route SIMILAR TO 'PATCH /cases/[^/]+/status' THEN 'changeStatus'
           WHEN route SIMILAR TO 'POST /cases/[^/]+/notes' THEN 'addNote'
       END AS flow
FROM access_log l LEFT JOIN routed USING (line_id)
