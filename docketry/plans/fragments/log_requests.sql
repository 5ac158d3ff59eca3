-- The log lines that have the combined format and a real date, with their fields.
WITH matched AS (
    SELECT line_id, service,
           regexp_extract(
               log_line,
               '^([^ "]+) - [^ "]+ \[(\d\d/[A-Z][a-z]{2}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4})\] '
                   || '"([^ "]+) ([^ "]+) HTTP/\d\.\d" (\d{3}|-) (\d+|-) "[^"]*" "([^"]*)"$',
               ['addr', 'stamp', 'method', 'url', 'status', 'bytes', 'agent']
           ) AS part
    FROM access_log
)
SELECT line_id, service, part.addr AS client_addr,
       try_strptime(part.stamp, '%d/%b/%Y:%H:%M:%S %z') AS ts,
       part.method AS method, part.url AS url, split_part(part.url, '?', 1) AS path,
       TRY_CAST(part.status AS INTEGER) AS status, TRY_CAST(part.bytes AS BIGINT) AS bytes,
       part.agent AS user_agent
FROM matched
WHERE ts IS NOT NULL
