SELECT case_type, from_status, to_status, count(*) AS moves, count(DISTINCT case_id) AS case_count,
       avg(hours_waited) AS mean_hours,
       moves / sum(moves) OVER (PARTITION BY case_type, from_status) AS share
FROM (${status_moves})
GROUP BY case_type, from_status, to_status
