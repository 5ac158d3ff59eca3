WITH periods AS (
    SELECT window_start + INTERVAL 15 SECOND AS period_end,
           sum(started) AS total, sum(c.ok) AS ok, sum(c.failed) AS failed,
           sum(started - c.ok - c.failed) AS in_flight,
           sum(if(flow = 'browseQueue', started, 0)) AS browse_queue,
           sum(if(flow = 'openCase', started, 0)) AS open_case,
           sum(if(flow = 'dashboard', started, 0)) AS dashboard,
           sum(if(flow = 'search', started, 0)) AS search,
           sum(if(flow = 'createCase', started, 0)) AS create_case,
           sum(if(flow = 'changeStatus', started, 0)) AS change_status,
           sum(if(flow = 'addNote', started, 0)) AS add_note
    FROM (${stream_request_counters}) c
    GROUP BY period_end
)
SELECT period_end, (sum(COLUMNS(* EXCLUDE (period_end))) OVER (ORDER BY period_end))::BIGINT
FROM periods
