-- Every case with its open and breach flags at the snapshot, its queue rank and its officer label.
SELECT *,
       status NOT IN ('Approved', 'Denied', 'Closed') AS is_open,
       is_open AND sla_due_date < TIMESTAMPTZ '2024-01-01 00:00:00+00' AS sla_breached,
       CASE priority WHEN 'Urgent' THEN 0 WHEN 'High' THEN 1 WHEN 'Medium' THEN 2 ELSE 3 END
           AS priority_rank,
       coalesce(nullif(assigned_officer, ''), 'Unassigned') AS officer
FROM cases
