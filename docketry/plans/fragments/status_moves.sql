-- Each move in the audit trail of a known case, and whether an earlier move had decided the case.
SELECT a.case_id, a.id, a.created_at, c.case_type,
       lag(a.status, 1, 'New') OVER trail AS from_status,
       a.status AS to_status,
       (epoch_us(a.created_at) - epoch_us(coalesce(lag(a.created_at) OVER trail, c.created_at)))
           / 3600e6 AS hours_waited,
       count(*) FILTER (a.status IN ('Approved', 'Denied', 'Closed'))
           OVER (trail ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) > 0 AS decided
FROM (${audit_notes}) a JOIN cases c ON c.id = a.case_id
WINDOW trail AS (PARTITION BY a.case_id ORDER BY a.created_at, a.id)
