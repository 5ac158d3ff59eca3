SELECT id AS case_id,
       pos::INTEGER AS pos,
       ['Application Form', 'Proof of Identity', 'Supporting Statement', 'Income Verification']
           [1 + ((id + pos) & 3)] || '.pdf' AS file_name,
       (1 + ((id + pos) & 7))::INTEGER AS page_count,
       'Processed' AS status,
       sha256(id || '-' || pos)[:16] AS checksum
FROM (SELECT id, unnest(range(1 + (id & 3))) AS pos FROM cases)
