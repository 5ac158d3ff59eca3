WITH states AS (${setting_states})
SELECT request_id, ts,
       coalesce(cpu.enabled, false) AS cpu_on, coalesce(cpu.intensity, 0) AS cpu_level,
       coalesce(db.enabled, false) AS db_on, coalesce(db.intensity, 0) AS db_level,
       coalesce(slow.enabled, false) AS slowdown_on, coalesce(slow.intensity, 0) AS slowdown_level
FROM (${requests})
ASOF LEFT JOIN (FROM states WHERE setting = 'HIGH_CPU') cpu ON ts >= cpu.since
ASOF LEFT JOIN (FROM states WHERE setting = 'DB_FAILURE_RATE') db ON ts >= db.since
ASOF LEFT JOIN (FROM states WHERE setting = 'BACKEND_SLOWDOWN') slow ON ts >= slow.since
