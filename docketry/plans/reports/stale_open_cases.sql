SELECT c.id, status, assigned_officer,
       greatest(c.updated_at, n.created_at) AS last_activity,
       (epoch_us(TIMESTAMP '2024-01-01') - epoch_us(last_activity)) // 86400000000 AS idle_days,
       n.id AS last_note_id,
       n.author AS last_author
FROM (${flagged_cases}) c
LEFT JOIN (
    SELECT DISTINCT ON (case_id) * FROM case_notes ORDER BY created_at DESC, id DESC
) n ON n.case_id = c.id
WHERE is_open AND last_activity + INTERVAL 720 HOUR < TIMESTAMPTZ '2024-01-01 00:00:00+00'
