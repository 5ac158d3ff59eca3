SELECT case_id, page, len(notes) AS note_count,
       notes[1].id AS first_note_id, notes[-1].id AS last_note_id
FROM (${case_note_pages})
