WITH expired AS (
    SELECT id FROM cases
    WHERE status IN ('Approved', 'Denied', 'Closed')
      AND closed_at < TIMESTAMPTZ '2023-10-01 00:00:00+00'
)
SELECT *
FROM (
    SELECT 'cases' AS table_name, id, id AS case_id FROM cases
    UNION ALL
    SELECT 'case_notes', id, case_id FROM case_notes
)
WHERE case_id NOT IN (SELECT id FROM expired)
