-- The dashboard over a relation named shown, which has the case columns and the time as_of.
WITH labels AS (
    SELECT 'status' AS dimension, status AS label, 1 AS weight FROM shown
    UNION ALL SELECT 'case_type', case_type, 1 FROM shown
    UNION ALL SELECT 'priority', priority, 1 FROM shown
    UNION ALL SELECT 'status',
        unnest(['New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed']), 0
    UNION ALL SELECT 'case_type',
        unnest(['Benefits Claim', 'FOIA Request', 'Permit Application', 'Appeal']), 0
    UNION ALL SELECT 'priority', unnest(['Low', 'Medium', 'High', 'Urgent']), 0
), unfinished AS (
    SELECT * FROM shown WHERE status NOT IN ('Approved', 'Denied', 'Closed')
), closings AS (
    SELECT count(closed_at) AS closed,
           sum(epoch_us(closed_at) - epoch_us(created_at)) AS micros,
           closed::HUGEINT * 8640000000 AS tenth
    FROM shown
)
SELECT dimension, label, sum(weight)::BIGINT AS case_count, NULL::DOUBLE AS avg_days
FROM labels
GROUP BY dimension, label
UNION ALL SELECT 'totals', 'total', count(*), NULL FROM shown
UNION ALL SELECT 'totals', 'open', count(*), NULL FROM unfinished
UNION ALL SELECT 'totals', 'sla_breaches', count(*), NULL FROM unfinished WHERE sla_due_date < as_of
UNION ALL SELECT 'totals', 'avg_days_to_close', closed,
    sign(micros) * ((abs(micros) + tenth // 2) // tenth) / 10 FROM closings
