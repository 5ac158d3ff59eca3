WITH requests AS (${requests})
SELECT r.request_id, r.ts,
       count(*) FILTER (e.ts < r.ts OR e.request_id < r.request_id) AS in_flight,
       in_flight >= 250 AS at_cap
FROM requests r LEFT JOIN requests e ON e.ts <= r.ts AND e.ended_at > r.ts
GROUP BY r.request_id, r.ts
