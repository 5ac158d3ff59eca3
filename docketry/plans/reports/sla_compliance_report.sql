SELECT (3 - grouping(m) - grouping(t) - grouping(p))::INTEGER AS depth,
       coalesce(m, 'ALL') AS month,
       coalesce(t, 'ALL') AS case_type,
       coalesce(p, 'ALL') AS priority,
       count(*) FILTER (in_time) AS on_time,
       count(*) FILTER (NOT in_time) AS closed_late,
       count(*) FILTER (in_time IS NULL) AS not_closed,
       on_time / count(*) AS compliance
FROM (
    SELECT strftime(timezone('UTC', created_at), '%Y-%m') AS m, case_type AS t, priority AS p,
           closed_at <= sla_due_date AS in_time
    FROM cases
    WHERE sla_due_date < TIMESTAMPTZ '2024-01-01 00:00:00+00'
)
GROUP BY ROLLUP (m, t, p)
HAVING count(*) > 0
