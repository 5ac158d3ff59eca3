WITH commands AS (
    SELECT DISTINCT *,
           coalesce(CASE WHEN json_valid(payload) THEN json_type(payload) <> 'OBJECT' END, true)
               AS malformed
    FROM case_commands
)
SELECT seq, ts, op, case_id,
       max(text) FILTER (field = 'citizenName') AS citizen_name,
       max(text) FILTER (field = 'caseType') AS case_type,
       max(text) FILTER (field = 'priority') AS priority,
       max(text) FILTER (field = 'fileName') AS file_name,
       max(text) FILTER (field = 'status') AS status,
       max(text) FILTER (field = 'officer') AS officer,
       max(text) FILTER (field = 'author') AS author,
       max(text) FILTER (field = 'body') AS body,
       malformed,
       CASE WHEN malformed THEN payload END AS raw
FROM commands LEFT JOIN (${payload_strings}) USING (seq)
GROUP BY seq, ts, op, case_id, malformed, payload
