WITH named AS (
    SELECT *, lower(trim(regexp_replace(citizen_name, (${white_space}) || '+', ' ', 'g'))) AS name
    FROM cases
), paired AS (
    SELECT id, case_type,
           lag(id) OVER filings AS previous_id,
           epoch_us(created_at) - lag(epoch_us(created_at)) OVER filings AS gap
    FROM named
    WHERE name <> ''
    WINDOW filings AS (PARTITION BY name, case_type ORDER BY created_at, id)
)
SELECT id, previous_id, case_type, gap // 1000000 AS gap_seconds
FROM paired
WHERE gap <= 168 * 3600000000
