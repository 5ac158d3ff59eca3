WITH admitted AS (
    SELECT c.* REPLACE (coalesce(c.file_name, 'application.pdf') AS file_name),
           a.file_bytes,
           (SELECT coalesce(max(id), 0) FROM cases) + row_number() OVER (ORDER BY seq) AS id
    FROM (${checked_commands}) c JOIN (SELECT DISTINCT * FROM attachments) a USING (seq)
    WHERE op = 'create' AND fault IS NULL AND a.file_bytes IS NOT NULL
)
SELECT seq, id, printf('CASE-%06d', id) AS case_number, citizen_name, case_type, 'New' AS status,
       priority, sla_due_date, ts AS created_at, file_name,
       sha256(file_bytes || encode(file_name))[:16] AS checksum,
       greatest(1, ceil(octet_length(file_bytes) / 65536))::INTEGER AS page_count
FROM admitted
