SELECT id,
       created_at + to_hours(24 * [5, 12, 21, 30][priority_rank + 1]) AS expected_due,
       sla_due_date AS stored_due,
       CASE
           WHEN stored_due = expected_due THEN 'ok'
           WHEN stored_due > expected_due THEN 'extended'
           WHEN stored_due < expected_due THEN 'shortened'
           ELSE 'missing'
       END AS finding
FROM (${flagged_cases})
