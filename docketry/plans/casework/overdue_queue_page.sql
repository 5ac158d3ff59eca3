SELECT row_number() OVER (ORDER BY priority_rank, sla_due_date, id) AS position,
       * EXCLUDE (is_open, priority_rank, officer),
       count(*) OVER () AS total
FROM (${flagged_cases})
WHERE sla_breached
QUALIFY position <= 25
