SELECT case_id, page,
       list({'id': id, 'author': author, 'body': body, 'created_at': created_at}
            ORDER BY created_at, id) AS notes
FROM (
    SELECT *, (row_number() OVER (PARTITION BY case_id ORDER BY created_at, id) + 99) // 100 AS page
    FROM case_notes
    WHERE case_id IN (SELECT id FROM cases)
)
GROUP BY case_id, page
