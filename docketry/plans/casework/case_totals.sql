SELECT max(case_count) FILTER (label = 'total') AS total,
       max(case_count) FILTER (label = 'open') AS open,
       max(case_count) FILTER (label = 'sla_breaches') AS sla_breaches,
       max(avg_days) AS avg_days_to_close
FROM (${caseload_dashboard})
WHERE dimension = 'totals'
