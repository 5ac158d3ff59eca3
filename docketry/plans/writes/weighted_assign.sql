SELECT id,
       (('0x' || md5('42:flow:' || id)[:8])::BIGINT % 100)::INTEGER AS draw,
       CASE
           WHEN draw < 30 THEN 'browseQueue'
           WHEN draw < 58 THEN 'openCase'
           WHEN draw < 72 THEN 'dashboard'
           WHEN draw < 82 THEN 'search'
           WHEN draw < 89 THEN 'createCase'
           WHEN draw < 95 THEN 'changeStatus'
           ELSE 'addNote'
       END AS label
FROM cases
