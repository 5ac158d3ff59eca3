WITH accepted AS (
    SELECT *, op = 'status' AND status IN ('New', 'In Review', 'Pending Info') AS reopens
    FROM (${judged_commands})
    WHERE reason IS NULL
), opened AS (
    SELECT * FROM cases
    UNION ALL
    SELECT target, printf('CASE-%06d', target), citizen_name, case_type, 'New', priority, NULL,
           sla_due_date, ts, ts, NULL
    FROM accepted
    WHERE op = 'create'
), effects AS (
    SELECT target AS id,
           last(ts ORDER BY seq) AS touched_at,
           last(status ORDER BY seq) FILTER (op = 'status') AS new_status,
           last(officer ORDER BY seq) FILTER (op = 'status' AND officer IS NOT NULL) AS new_officer,
           bool_or(reopens) AS reopened,
           first(ts ORDER BY seq) FILTER (op = 'status' AND NOT undone) AS first_closing
    FROM (
        SELECT *, bool_or(reopens) OVER (PARTITION BY target ORDER BY seq DESC) AS undone
        FROM accepted
    )
    GROUP BY target
)
SELECT opened.* REPLACE (
           coalesce(new_status, status) AS status,
           coalesce(new_officer, assigned_officer) AS assigned_officer,
           coalesce(touched_at, updated_at) AS updated_at,
           if(reopened, first_closing, coalesce(closed_at, first_closing)) AS closed_at
       )
FROM opened LEFT JOIN effects USING (id)
