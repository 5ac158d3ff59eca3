SELECT DISTINCT c.seq, c.ts,
       CASE
           WHEN a.seq IS NULL THEN 'missing'
           WHEN a.file_bytes IS NULL THEN 'unreadable'
           ELSE 'attached'
       END AS outcome,
       a.uploaded_at,
       octet_length(a.file_bytes) AS size_bytes
FROM case_commands c
LEFT JOIN attachments a
  ON a.seq = c.seq AND a.uploaded_at BETWEEN c.ts - INTERVAL 1 HOUR AND c.ts + INTERVAL 1 HOUR
WHERE c.op = 'create'
