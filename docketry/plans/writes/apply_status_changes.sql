SELECT c.* REPLACE (
           h.status AS status,
           h.assigned_officer AS assigned_officer,
           h.valid_from AS updated_at,
           h.closed_at AS closed_at
       ),
       h.version AS changes
FROM cases c JOIN (${case_status_history}) h ON h.case_id = c.id AND h.valid_to IS NULL
