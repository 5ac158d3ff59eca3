SELECT DISTINCT request_id, ts, flow,
       coalesce(cpu.enabled, false) AS cpu_on, coalesce(cpu.intensity, 0)::BIGINT AS cpu_level,
       coalesce(db.enabled, false) AS db_on, coalesce(db.intensity, 0)::BIGINT AS db_level,
       coalesce(slow.enabled, false) AS slowdown_on,
       coalesce(slow.intensity, 0)::BIGINT AS slowdown_level
FROM api_requests
LEFT JOIN control_settings cpu ON cpu.setting = 'HIGH_CPU'
LEFT JOIN control_settings db ON db.setting = 'DB_FAILURE_RATE'
LEFT JOIN control_settings slow ON slow.setting = 'BACKEND_SLOWDOWN'
