-- Each command of the mixed log with the case it acts on and the reason to refuse it, if any.
WITH counted AS (
    SELECT *,
           last_stored_id + count(*) FILTER (op = 'create' AND fault IS NULL) OVER (ORDER BY seq)
               AS last_id
    FROM (${checked_commands}), (SELECT coalesce(max(id), 0) AS last_stored_id FROM cases)
)
SELECT *,
       CASE WHEN op = 'create' THEN last_id ELSE case_id END AS target,
       CASE
           WHEN fault IS NOT NULL OR op = 'create' THEN fault
           WHEN case_id IN (SELECT id FROM cases) THEN NULL
           WHEN case_id > last_stored_id AND case_id <= last_id THEN NULL
           ELSE 'unknown_case'
       END AS reason
FROM counted
