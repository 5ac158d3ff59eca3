SELECT asked.id, if(d.id IS NULL, 404, 200) AS code, d.* EXCLUDE (id)
FROM (
    SELECT DISTINCT case_id AS id FROM api_requests WHERE flow = 'openCase' AND case_id IS NOT NULL
) asked
LEFT JOIN (${case_detail}) d ON d.id = asked.id
