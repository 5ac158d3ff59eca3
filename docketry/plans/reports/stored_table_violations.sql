WITH checked AS (SELECT * FROM cases)
SELECT 'cases' AS table_name, * FROM (${case_rule_violations})
UNION ALL SELECT 'case_notes', 'not_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM case_notes) ON COLUMNS(*))
UNION ALL SELECT 'case_notes', 'primary_key', 'id', count(*) FROM case_notes
    WHERE id IN (SELECT id FROM case_notes GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'case_notes', 'foreign_key', 'case_id', count(*)
    FROM case_notes n ANTI JOIN cases c ON c.id = n.case_id
UNION ALL SELECT 'control_settings', 'not_null', *
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(*)) FROM control_settings) ON COLUMNS(*))
UNION ALL SELECT 'control_settings', 'primary_key', 'setting', count(*) FROM control_settings
    WHERE setting IN (SELECT setting FROM control_settings GROUP BY ALL HAVING count(*) > 1)
