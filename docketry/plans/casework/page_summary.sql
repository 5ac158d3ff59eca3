SELECT 1::BIGINT AS page, 25 AS page_size, count(*) AS total, least(total, 1) AS first_row,
       least(total, 25) AS last_row, greatest(1, (total + 24) // 25) AS page_count
FROM (${breached_cases})
