-- The notes that record a status change, with that status.
SELECT n.id, n.case_id, n.created_at, s.status
FROM case_notes n
JOIN unnest(['New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed']) s (status)
  ON n.body = 'Status changed to "' || s.status || '".'
