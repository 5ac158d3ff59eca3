SELECT coalesce(r.flow, 'unknown') AS flow, service, is_required, count(*) AS calls,
       count(*) FILTER (c.status IS NULL OR c.status NOT BETWEEN 200 AND 299) AS failed,
       avg(c.duration_ms) FILTER (c.duration_ms >= 0) AS mean_duration_ms,
       max(c.duration_ms) FILTER (c.duration_ms >= 0) AS max_duration_ms
FROM (SELECT DISTINCT * FROM service_calls) c LEFT JOIN (${requests}) r USING (request_id)
GROUP BY ALL
