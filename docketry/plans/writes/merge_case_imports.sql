WITH candidates AS (
    SELECT * EXCLUDE (import_id, omitted)
    FROM case_imports
    WHERE (${is_complete_case})
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, import_id DESC) = 1
), holders AS (
    SELECT id, case_number FROM cases UNION ALL SELECT id, case_number FROM candidates
), applied AS (
    SELECT k.*, if(c.id IS NULL, 'inserted', 'updated') AS action
    FROM candidates k LEFT JOIN cases c USING (id)
    WHERE (c.id IS NULL OR k.updated_at > c.updated_at)
      AND NOT EXISTS (SELECT 1 FROM holders h WHERE h.case_number = k.case_number AND h.id <> k.id)
)
SELECT * FROM applied
UNION ALL
SELECT *, 'kept' FROM cases WHERE id NOT IN (SELECT id FROM applied)
