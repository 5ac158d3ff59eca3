WITH notes AS (
    SELECT 1 AS kind_order, id AS case_id, 'intake' AS kind,
           coalesce(assigned_officer, 'Intake System') AS author,
           [
               'Acknowledgement letter sent by post.',
               'Applicant prefers to be reached by telephone.',
               'No earlier case found under this name.',
               'Expected waiting time explained.',
               'No interpreter is needed.'
           ][1 + ('0x' || md5('42:intake:' || id)[:8])::BIGINT % 5] AS body,
           created_at + INTERVAL 6 HOUR AS created_at
    FROM cases
    WHERE status <> 'New'
    UNION ALL
    SELECT kind_order, id, kind, coalesce(assigned_officer, fallback_author), body,
           if(kind = 'outcome', closed_at, created_at + INTERVAL 72 HOUR) AS noted_at
    FROM cases JOIN (
        VALUES
            ('Approved', 2, 'outcome', 'Adjudication System',
             'Determination: APPROVED. Notice of decision issued to applicant.'),
            ('Denied', 2, 'outcome', 'Adjudication System',
             'Determination: DENIED. Applicant advised of appeal rights.'),
            ('Closed', 2, 'outcome', 'Adjudication System',
             'Case closed. No further action required.'),
            ('Pending Info', 3, 'pending', NULL,
             'Additional information requested from applicant. '
                 || 'Awaiting response before adjudication.')
    ) wording (status, kind_order, kind, fallback_author, body) USING (status)
    WHERE noted_at IS NOT NULL
)
SELECT row_number() OVER (ORDER BY kind_order, case_id) AS id, * EXCLUDE (kind_order)
FROM notes
