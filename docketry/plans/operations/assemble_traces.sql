WITH traces AS (
    SELECT request_id,
           list(struct_pack(pos, service, is_required, started_at, status, duration_ms)
                ORDER BY pos) AS spans,
           list(service) AS called,
           bool_or(service = 'document-service'
                   AND coalesce(status NOT BETWEEN 200 AND 299, true)) AS upload_failed
    FROM (SELECT DISTINCT * FROM service_calls)
    GROUP BY request_id
), judged AS (
    SELECT *,
           CASE
               WHEN flow = 'createCase' AND upload_failed THEN ['document-service']
               WHEN flow IN ('createCase', 'openCase') THEN ['case-service', 'document-service']
               WHEN flow IN ('browseQueue', 'search', 'dashboard', 'changeStatus', 'addNote')
                   THEN ['case-service']
               ELSE []
           END AS expected
    FROM traces LEFT JOIN (SELECT DISTINCT * FROM api_requests) USING (request_id)
)
SELECT request_id, flow, ts, status, duration_ms, spans,
       [name FOR name IN expected IF NOT list_contains(called, name)] AS missing_services,
       CASE
           WHEN flow IS NULL THEN 'orphan'
           ELSE if(list_has_all(called, expected), 'complete', 'incomplete')
       END AS state
FROM judged
