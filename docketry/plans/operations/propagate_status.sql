WITH calls AS (
    SELECT *, coalesce(status NOT BETWEEN 200 AND 299, true) AS fails FROM service_calls
), deciding AS (
    SELECT DISTINCT ON (request_id) * FROM calls WHERE fails AND is_required ORDER BY pos
)
SELECT request_id, flow,
       CASE
           WHEN d.pos IS NULL THEN if(flow IN ('createCase', 'addNote'), 201, 200)
           ELSE if(d.status >= 400, d.status, 502)
       END AS derived_status,
       d.service AS failed_service,
       request_id IN (SELECT request_id FROM calls WHERE fails AND NOT is_required) AS degraded,
       r.status IS NOT DISTINCT FROM derived_status AS matches_client
FROM (${requests}) r LEFT JOIN deciding d USING (request_id)
WHERE request_id IN (SELECT request_id FROM calls)
