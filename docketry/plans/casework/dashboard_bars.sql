SELECT dimension, label, case_count,
       floor(case_count / greatest(1, max(case_count) OVER (PARTITION BY dimension)) * 100 + 0.5)
           ::INTEGER AS "percent"
FROM (${caseload_dashboard})
WHERE dimension <> 'totals'
