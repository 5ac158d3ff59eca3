WITH checked AS (SELECT * FROM case_imports)
SELECT * FROM (${case_rule_violations})
