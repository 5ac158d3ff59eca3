WITH defaulted AS (
    SELECT * REPLACE (
        if(created_at IS NULL AND 'created_at' IN omitted,
           TIMESTAMPTZ '2024-01-01 00:00:00+00', created_at) AS created_at,
        if(updated_at IS NULL AND 'updated_at' IN omitted,
           TIMESTAMPTZ '2024-01-01 00:00:00+00', updated_at) AS updated_at
    )
    FROM case_imports
), records AS (
    SELECT *, (${is_complete_case}) AS complete FROM defaulted
)
SELECT import_id, id, case_number, created_at, updated_at,
       CASE
           WHEN NOT complete THEN 'null_value'
           WHEN id IN (SELECT id FROM cases)
               OR row_number() OVER (PARTITION BY complete, id ORDER BY import_id) > 1
               THEN 'duplicate_id'
           WHEN case_number IN (SELECT case_number FROM cases)
               OR row_number() OVER (PARTITION BY complete, case_number ORDER BY import_id) > 1
               THEN 'duplicate_number'
           ELSE 'loaded'
       END AS outcome
FROM records
