SELECT *,
       if(total = 0, 0, (page - 1) * page_size + 1) AS first_row,
       least(total, page * page_size) AS last_row,
       greatest(1, (total + page_size - 1) // page_size) AS page_count
FROM (
    SELECT request_id, r.page, r.page_size, count(m.case_id) AS total
    FROM (${queue_requests}) r LEFT JOIN (${queue_matches}) m USING (request_id)
    GROUP BY ALL
)
