-- The violations of each rule of the case table in a relation named checked.
SELECT 'not_null' AS rule, column_name, violations
FROM (
    UNPIVOT (
        SELECT count(*) - count(COLUMNS([
            'id', 'case_number', 'citizen_name', 'case_type', 'status', 'priority',
            'created_at', 'updated_at'
        ]))
        FROM checked
    ) ON COLUMNS(*) INTO NAME column_name VALUE violations
)
UNION ALL SELECT 'primary_key', 'id', count(*) FROM checked
    WHERE id IN (SELECT id FROM checked GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'unique', 'case_number', count(*) FROM checked
    WHERE case_number IN (SELECT case_number FROM checked GROUP BY ALL HAVING count(*) > 1)
UNION ALL SELECT 'known_value', 'case_type', count(*) FROM checked
    WHERE case_type NOT IN ('Benefits Claim', 'FOIA Request', 'Permit Application', 'Appeal')
UNION ALL SELECT 'known_value', 'status', count(*) FROM checked
    WHERE status NOT IN ('New', 'In Review', 'Pending Info', 'Approved', 'Denied', 'Closed')
UNION ALL SELECT 'known_value', 'priority', count(*) FROM checked
    WHERE priority NOT IN ('Low', 'Medium', 'High', 'Urgent')
