WITH versions AS (
    SELECT id AS case_id, 0 AS version, status, assigned_officer AS officer, closed_at AS closing,
           updated_at AS valid_from
    FROM cases
    UNION ALL
    SELECT case_id, row_number() OVER (PARTITION BY case_id ORDER BY seq), status, officer,
           CASE WHEN status IN ('Approved', 'Denied', 'Closed') THEN ts END, ts
    FROM (${checked_commands})
    WHERE op = 'status' AND fault IS NULL AND case_id IN (SELECT id FROM cases)
), spells AS (
    SELECT *,
           count(*) FILTER (closing IS NULL) OVER (PARTITION BY case_id ORDER BY version) AS spell
    FROM versions
)
SELECT case_id, version, status,
       last_value(officer IGNORE NULLS) OVER in_order AS assigned_officer,
       first_value(closing IGNORE NULLS) OVER (PARTITION BY case_id, spell ORDER BY version)
           AS closed_at,
       valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM spells
WINDOW in_order AS (PARTITION BY case_id ORDER BY version)
