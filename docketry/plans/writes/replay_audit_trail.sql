SELECT (SELECT coalesce(max(id), 0) FROM case_notes) + row_number() OVER (ORDER BY seq) AS id,
       seq,
       target AS case_id,
       coalesce(
           CASE op WHEN 'create' THEN 'Intake System' WHEN 'status' THEN officer ELSE author END,
           'Case Officer'
       ) AS author,
       CASE op
           WHEN 'create' THEN 'Case created via intake portal.'
           WHEN 'status' THEN 'Status changed to "' || status || '".'
           ELSE body
       END AS body,
       ts AS created_at
FROM (${judged_commands})
WHERE reason IS NULL
