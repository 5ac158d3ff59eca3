WITH trimmed AS (
    SELECT seq, op,
           nullif(
               regexp_replace(
                   COLUMNS(['citizen_name', 'file_name', 'body']),
                   '^' || space || '+|' || space || '+$', '', 'g'
               ),
               ''
           )
    FROM (SELECT *, (${white_space}) AS space FROM (${parse_command_payloads}))
    WHERE op IN ('create', 'note')
)
SELECT seq, op,
       CASE WHEN op = 'create' THEN t.citizen_name END AS citizen_name,
       CASE WHEN op = 'create' THEN coalesce(t.file_name, 'application.pdf') END AS file_name,
       CASE WHEN op = 'note' THEN t.body END AS body,
       if(op = 'create', t.citizen_name, t.body) IS NULL AS blank
FROM trimmed t
