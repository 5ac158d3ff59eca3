WITH states AS (
    SELECT *, lag(enabled) OVER (PARTITION BY setting ORDER BY since) AS was_enabled
    FROM (${setting_states})
    WHERE setting IN ('HIGH_CPU', 'DB_FAILURE_RATE', 'BACKEND_SLOWDOWN')
), episodes AS (
    SELECT setting, since AS started_at,
           (
               SELECT min(later.since) FROM states later
               WHERE later.setting = s.setting AND later.since > s.since AND NOT later.enabled
           ) AS ended_at
    FROM states s
    WHERE enabled AND NOT was_enabled
)
SELECT setting, started_at, e.ended_at,
       count(*) FILTER (ts >= started_at) AS during_requests,
       count(*) FILTER (ts >= started_at AND NOT is_ok) AS during_failed,
       avg(usable_ms) FILTER (ts >= started_at) AS during_mean_ms,
       count(*) FILTER (ts < started_at) AS before_requests,
       count(*) FILTER (ts < started_at AND NOT is_ok) AS before_failed,
       avg(usable_ms) FILTER (ts < started_at) AS before_mean_ms
FROM episodes e
LEFT JOIN (${requests}) r
  ON ts >= started_at - INTERVAL 15 MINUTE AND ts < coalesce(e.ended_at, 'infinity')
GROUP BY setting, started_at, e.ended_at
