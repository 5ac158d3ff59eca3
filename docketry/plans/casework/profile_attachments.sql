SELECT seq, name AS file_name,
       file_bytes IS NOT NULL AS valid,
       sha256(file_bytes || encode(name))[:16] AS checksum,
       CASE WHEN valid THEN greatest(1, ceil(octet_length(file_bytes) / 65536)) END::INTEGER
           AS page_count,
       64 * page_count AS size_kb,
       'application/pdf' AS mime_type,
       uploaded_at AS processed_at
FROM (SELECT DISTINCT *, coalesce(nullif(file_name, ''), 'attachment.pdf') AS name FROM attachments)
