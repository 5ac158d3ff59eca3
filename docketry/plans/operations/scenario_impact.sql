SELECT setting, enabled, flow, count(*) AS requests, count(*) FILTER (NOT is_ok) AS failed,
       failed / requests AS failure_rate, avg(usable_ms) AS mean_duration_ms
FROM (
    SELECT request_id,
           unnest(['HIGH_CPU', 'DB_FAILURE_RATE', 'BACKEND_SLOWDOWN']) AS setting,
           unnest([cpu_on, db_on, slowdown_on]) AS enabled
    FROM (${settings_as_of})
)
JOIN (${requests}) USING (request_id)
GROUP BY setting, enabled, flow
