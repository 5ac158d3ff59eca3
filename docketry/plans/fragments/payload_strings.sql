-- The top-level string fields of each command whose payload is a JSON object.
SELECT seq, field, json_extract_string(payload, '/' || field) AS text
FROM (
    SELECT seq, payload, unnest(json_keys(payload)) AS field
    FROM (
        SELECT DISTINCT seq, CASE WHEN json_valid(payload) THEN payload END AS payload
        FROM case_commands
    )
)
WHERE json_type(payload, '/' || field) = 'VARCHAR'
