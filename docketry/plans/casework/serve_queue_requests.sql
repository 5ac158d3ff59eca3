SELECT request_id, position, case_id, case_number
FROM (${queue_matches})
WHERE (position - 1) // page_size + 1 = page
