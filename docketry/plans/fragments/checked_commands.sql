-- Each command with empty fields read as missing, and the fault that it has on its own, if any.
SELECT * REPLACE (
           CASE WHEN priority IN ('Urgent', 'High', 'Low') THEN priority ELSE 'Medium' END
               AS priority
       ),
       ts + 24 * to_hours(
           CASE priority WHEN 'Urgent' THEN 5 WHEN 'High' THEN 12 WHEN 'Low' THEN 30 ELSE 21 END
       ) AS sla_due_date,
       CASE
           WHEN op NOT IN ('create', 'status', 'note') THEN 'unknown_op'
           WHEN malformed THEN 'malformed'
           WHEN op = 'create' AND (citizen_name IS NULL OR case_type IS NULL) THEN 'missing_field'
           WHEN op = 'create' AND case_type
               NOT IN ('Benefits Claim', 'FOIA Request', 'Permit Application', 'Appeal')
               THEN 'unknown_type'
           WHEN op = 'status' AND coalesce(status, '')
               NOT IN ('New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed')
               THEN 'bad_status'
           WHEN op = 'note' AND body IS NULL THEN 'missing_field'
       END AS fault
FROM (
    SELECT seq, ts, op, case_id, malformed, priority, status,
           nullif(citizen_name, '') AS citizen_name,
           nullif(case_type, '') AS case_type,
           nullif(file_name, '') AS file_name,
           nullif(officer, '') AS officer,
           nullif(author, '') AS author,
           nullif(body, '') AS body
    FROM (${parse_command_payloads})
)
