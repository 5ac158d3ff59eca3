SELECT seq, previous_seq, op, case_id, gap // 1000 AS gap_ms
FROM (
    SELECT *,
           lag(seq) OVER alike AS previous_seq,
           epoch_us(ts) - lag(epoch_us(ts)) OVER alike AS gap
    FROM (SELECT DISTINCT * FROM case_commands)
    WINDOW alike AS (PARTITION BY op, case_id, payload ORDER BY ts, seq)
)
WHERE gap <= 5000000
