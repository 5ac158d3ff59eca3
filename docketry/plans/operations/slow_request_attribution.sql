WITH spans AS (
    SELECT DISTINCT request_id, flow, r.duration_ms, pos, service,
           greatest(epoch_us(started_at), epoch_us(ts)) AS begins,
           least(epoch_us(started_at) + 1000 * greatest(c.duration_ms, 0), epoch_us(ended_at))
               AS ends
    FROM (${requests}) r JOIN service_calls c USING (request_id)
    WHERE r.duration_ms >= 500
), pieces AS (
    SELECT request_id, edge,
           lead(edge) OVER (PARTITION BY request_id ORDER BY edge) - edge AS micros
    FROM (SELECT DISTINCT request_id, unnest([begins, ends]) AS edge FROM spans)
), waits AS (
    SELECT request_id, sum(micros) // 1000 AS waited
    FROM pieces p
    WHERE EXISTS (
        SELECT 1 FROM spans s WHERE s.request_id = p.request_id AND begins <= edge AND edge < ends
    )
    GROUP BY request_id
)
SELECT DISTINCT ON (request_id)
       request_id, flow, duration_ms,
       coalesce(waited, 0)::BIGINT AS waiting_ms,
       duration_ms - waiting_ms AS gateway_ms,
       if(gateway_ms > waiting_ms, 'gateway', service) AS culprit
FROM spans LEFT JOIN waits USING (request_id)
ORDER BY greatest(ends - begins, 0) DESC, pos
