SELECT id, priority_rank, sla_due_date,
       row_number() OVER (ORDER BY priority_rank, sla_due_date NULLS LAST, id) AS position,
       (position + 24) // 25 AS page
FROM (${flagged_cases})
