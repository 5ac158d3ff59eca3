SELECT case_id, requests, if(c.id IS NULL, 404, 200) AS code,
       case_number, status, sla_due_date, sla_breached
FROM (
    SELECT case_id, count(DISTINCT request_id) AS requests
    FROM api_requests
    WHERE case_id IS NOT NULL
    GROUP BY case_id
)
LEFT JOIN (${flagged_cases}) c ON c.id = case_id
