WITH waits AS (
    SELECT date_trunc('week', timezone('UTC', c.created_at))::DATE AS week, c.priority,
           (
               SELECT (epoch_us(min(n.created_at)) - epoch_us(c.created_at)) / 3600e6
               FROM case_notes n
               WHERE n.case_id = c.id AND n.created_at >= c.created_at
                 AND n.author NOT IN ('Intake System', 'Adjudication System')
           ) AS hours_waited
    FROM cases c
)
SELECT week, priority, count(*) AS case_count, count(hours_waited) AS responded,
       avg(hours_waited) AS mean_hours, median(hours_waited) AS median_hours
FROM waits
GROUP BY week, priority
