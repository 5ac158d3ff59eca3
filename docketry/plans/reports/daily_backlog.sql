WITH days AS (
    SELECT start::DATE AS day, epoch_us(start) AS begins, begins + 86400000000 AS ends
    FROM generate_series(TIMESTAMP '2023-06-15', TIMESTAMP '2023-12-31', INTERVAL 1 DAY) t (start)
), timed AS (
    SELECT case_type, epoch_us(created_at) AS opens, epoch_us(sla_due_date) AS due,
           epoch_us(if(closed_at < created_at, created_at, closed_at)) AS closes
    FROM cases
)
SELECT day, case_type,
       count(*) FILTER (opens >= begins AND opens < ends) AS opened,
       count(*) FILTER (closes >= begins AND closes < ends) AS closed,
       count(*) FILTER (opens < ends AND coalesce(closes >= ends, true)) AS backlog,
       count(*) FILTER (opens < ends AND coalesce(closes >= ends, true) AND due < ends) AS overdue
FROM days, timed
GROUP BY day, case_type
