SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY created_at, id) AS position,
       id AS note_id, author, body, created_at
FROM case_notes
WHERE case_id IN (SELECT case_id FROM api_requests WHERE flow = 'openCase')
