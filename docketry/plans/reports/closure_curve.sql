WITH seen AS (
    SELECT case_type, closed_at, micros // 86400000000 AS days
    FROM (
        SELECT *, coalesce(epoch_us(closed_at), epoch_us(TIMESTAMP '2024-01-01'))
                      - epoch_us(created_at) AS micros
        FROM cases
    )
    WHERE micros >= 0
), steps AS (
    SELECT case_type, days,
           (SELECT count(*) FROM seen r WHERE r.case_type = s.case_type AND r.days >= s.days)
               AS at_risk,
           count(*) AS closed
    FROM seen s
    WHERE closed_at IS NOT NULL
    GROUP BY case_type, days
)
SELECT case_type, days::INTEGER AS days, at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY case_type ORDER BY days) AS still_open
FROM steps
