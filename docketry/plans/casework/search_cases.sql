SELECT q, id AS case_id, case_number, citizen_name
FROM (SELECT DISTINCT params.q AS q FROM api_requests WHERE params.q <> '')
JOIN cases
  ON lower(citizen_name) LIKE lower('%' || q || '%') ESCAPE '\'
  OR lower(case_number) LIKE lower('%' || q || '%') ESCAPE '\'
