SELECT officer,
       count(*) AS total_cases,
       count(*) FILTER (is_open) AS open_cases,
       count(*) FILTER (sla_breached) AS breached,
       avg((epoch_us(closed_at) - epoch_us(created_at)) / 86400e6) AS mean_days_to_close,
       (SELECT count(*) FROM case_notes WHERE author = officer) AS notes_written,
       rank() OVER (ORDER BY open_cases DESC) AS load_rank
FROM (${flagged_cases})
GROUP BY officer
