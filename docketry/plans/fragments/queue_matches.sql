-- Every case that passes the filters of each queue request, with its position among them.
SELECT r.request_id, r.page, r.page_size, c.id AS case_id, c.case_number,
       row_number() OVER (
           PARTITION BY r.request_id ORDER BY c.priority_rank, c.sla_due_date NULLS LAST, c.id
       ) AS position
FROM (${queue_requests}) r
JOIN (SELECT q, case_id FROM (${search_cases}) UNION ALL SELECT '', id FROM cases) found
  ON found.q = coalesce(r.params.q, '')
JOIN (${flagged_cases}) c ON c.id = found.case_id
WHERE coalesce(r.params.status, '') IN ('', c.status)
  AND coalesce(r.params.case_type, '') IN ('', c.case_type)
  AND coalesce(r.params.priority, '') IN ('', c.priority)
  AND (r.params.sla_breached IS DISTINCT FROM 'true' OR c.sla_breached)
