WITH aged AS (
    SELECT *,
           (epoch_us(TIMESTAMP '2024-01-01') - epoch_us(sla_due_date)) / 86400e6 AS days_overdue,
           (epoch_us(TIMESTAMP '2024-01-01') - epoch_us(created_at)) / 86400e6 AS age
    FROM (${flagged_cases})
    WHERE is_open
)
SELECT case_type, priority,
       CASE
           WHEN days_overdue > 90 THEN 'overdue_more'
           WHEN days_overdue > 30 THEN 'overdue_90'
           WHEN days_overdue > 7 THEN 'overdue_30'
           WHEN days_overdue > 0 THEN 'overdue_7'
           WHEN days_overdue <= 0 THEN 'not_due'
           ELSE 'no_deadline'
       END AS band,
       count(*) AS case_count,
       count(*) FILTER (coalesce(assigned_officer, '') = '') AS unassigned,
       avg(age) AS mean_age_days
FROM aged
GROUP BY ALL
