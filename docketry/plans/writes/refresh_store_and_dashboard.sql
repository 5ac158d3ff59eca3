WITH shown AS (SELECT *, TIMESTAMPTZ '2024-01-31 00:00:00+00' AS as_of FROM (${replay_commands}))
SELECT * FROM (${dashboard_rows})
