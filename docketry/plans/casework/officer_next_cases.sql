SELECT officer,
       row_number() OVER (PARTITION BY officer ORDER BY priority_rank, sla_due_date NULLS LAST, id)
           ::INTEGER AS position,
       id AS case_id, priority, sla_due_date, sla_breached
FROM (${flagged_cases})
WHERE is_open
QUALIFY position <= 10
