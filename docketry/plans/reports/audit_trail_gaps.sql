WITH audited AS (
    SELECT DISTINCT ON (case_id) case_id, status FROM (${audit_notes})
    ORDER BY created_at DESC, id DESC
)
SELECT id AS case_id, 'no_intake_note' AS finding, case_number FROM cases
    WHERE id NOT IN (SELECT case_id FROM case_notes WHERE author = 'Intake System')
UNION ALL SELECT id, 'status_not_audited', case_number
    FROM cases c LEFT JOIN audited a ON a.case_id = c.id
    WHERE c.status <> coalesce(a.status, 'New')
UNION ALL SELECT c.id, 'stale_updated_at', case_number
    FROM cases c SEMI JOIN case_notes n
    ON n.case_id = c.id AND n.created_at > c.updated_at + INTERVAL 1 SECOND
UNION ALL SELECT id, 'close_time_mismatch', case_number FROM (${flagged_cases})
    WHERE is_open = (closed_at IS NOT NULL)
