SELECT *
FROM cases
WHERE status NOT IN ('Approved', 'Denied', 'Closed')
  AND sla_due_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
