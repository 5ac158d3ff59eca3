SELECT c.* EXCLUDE (is_open, priority_rank, officer),
       coalesce(n.notes, []) AS notes,
       coalesce(CASE WHEN r.error_text IS NULL THEN r.docs END, []) AS docs,
       r.error_text AS document_error
FROM (${flagged_cases}) c
LEFT JOIN (${nested_notes}) n ON n.case_id = c.id
LEFT JOIN (
    SELECT DISTINCT ON (case_id) * FROM document_replies ORDER BY fetched_at DESC, reply_id DESC
) r ON r.case_id = c.id
