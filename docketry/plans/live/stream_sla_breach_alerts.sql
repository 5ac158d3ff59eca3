SELECT c.id AS case_id, c.sla_due_date,
       coalesce(arg_max(k.status, k.seq), c.status) AS status_at_due
FROM cases c
LEFT JOIN (FROM (${checked_commands}) WHERE op = 'status' AND fault IS NULL) k
  ON k.case_id = c.id AND k.ts <= c.sla_due_date
WHERE c.sla_due_date >= TIMESTAMPTZ '2024-01-01 00:00:00+00'
  AND c.sla_due_date < (SELECT max(ts) FROM case_commands)
GROUP BY c.id, c.sla_due_date, c.status
HAVING status_at_due NOT IN ('Approved', 'Denied', 'Closed')
