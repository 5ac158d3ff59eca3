WITH stored AS (${extract_from_database})
SELECT 1 AS version, status, count(*) AS case_count, sum(note_count)::BIGINT AS note_count,
       false AS is_current
FROM stored
GROUP BY status
UNION ALL
SELECT 2, changed.status, count(*), sum(note_count + changes)::BIGINT, true
FROM (${apply_status_changes}) changed JOIN stored USING (id)
GROUP BY changed.status
