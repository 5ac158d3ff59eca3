SELECT * FROM case_notes WHERE case_id NOT IN (SELECT id FROM cases)
