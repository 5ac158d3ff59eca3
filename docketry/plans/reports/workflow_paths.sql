WITH routes AS (
    SELECT 'New' || coalesce(string_agg('>' || to_status, '' ORDER BY m.created_at, m.id), '')
               AS path,
           (1 + count(m.id))::INTEGER AS path_length,
           count(*) FILTER (
               from_status IN ('Approved', 'Denied', 'Closed')
               AND to_status NOT IN ('Approved', 'Denied', 'Closed')
           ) > 0 AS reopened
    FROM cases c LEFT JOIN (${status_moves}) m ON m.case_id = c.id AND from_status <> to_status
    GROUP BY c.id
)
SELECT path, path_length, count(*) AS case_count, reopened FROM routes GROUP BY ALL
