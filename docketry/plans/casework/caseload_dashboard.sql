WITH shown AS (SELECT *, TIMESTAMPTZ '2024-01-01 00:00:00+00' AS as_of FROM cases)
SELECT * FROM (${dashboard_rows})
