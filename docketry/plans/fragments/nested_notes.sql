-- The notes of each case as one list, oldest first.
SELECT case_id,
       list({'id': id, 'author': author, 'body': body, 'created_at': created_at}
            ORDER BY created_at, id) AS notes
FROM case_notes
GROUP BY case_id
