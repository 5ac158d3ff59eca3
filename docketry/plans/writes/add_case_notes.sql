SELECT (SELECT coalesce(max(id), 0) FROM case_notes) + row_number() OVER (ORDER BY seq) AS id,
       seq, case_id, coalesce(author, 'Case Officer') AS author, body, ts AS created_at,
       first_value(ts) OVER (PARTITION BY case_id ORDER BY seq DESC) AS case_updated_at
FROM (${checked_commands})
WHERE op = 'note' AND fault IS NULL AND case_id IN (SELECT id FROM cases)
