SELECT seq, case_number,
       min(seq) OVER (PARTITION BY case_number) AS first_seq,
       first_seq <> seq OR case_number IN (SELECT case_number FROM cases) AS collides
FROM (
    SELECT seq,
           epoch_us(ts) // 1000 - if(epoch_us(ts) % 1000 < 0, 1, 0) AS millis,
           'CASE-9' || right('00000' || abs(millis), 6) AS case_number
    FROM (${checked_commands})
    WHERE op = 'create' AND fault IS NULL
)
