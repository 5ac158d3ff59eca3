SELECT id, case_number, citizen_name, case_type,
       regexp_replace(lower(status), (${white_space}) || '+', '-', 'g') AS status_slug,
       regexp_replace(lower(priority), (${white_space}) || '+', '-', 'g') AS priority_slug,
       officer,
       coalesce(strftime(timezone('UTC', sla_due_date), '%b %-d, %Y'), '—') AS due,
       strftime(timezone('UTC', created_at), '%b %-d, %Y') AS opened,
       strftime(timezone('UTC', updated_at), '%b %-d, %Y') AS updated,
       coalesce(strftime(timezone('UTC', closed_at), '%b %-d, %Y'), '—') AS closed,
       coalesce(sla_breached, false) AS past_sla
FROM (${flagged_cases})
