SELECT case_type, status, count(*) AS case_count,
       count(*) FILTER (
           sla_due_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
           AND status NOT IN ('Approved', 'Denied', 'Closed')
       ) AS breached
FROM (${apply_status_changes})
GROUP BY case_type, status
