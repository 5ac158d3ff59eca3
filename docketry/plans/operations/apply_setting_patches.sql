SELECT setting, enabled, intensity, valid_from AS updated_at, version AS patches
FROM (${setting_history})
WHERE valid_to IS NULL
UNION ALL
SELECT name, false, 0, NULL, 0
FROM unnest(['HIGH_CPU', 'DB_FAILURE_RATE', 'BACKEND_SLOWDOWN', 'LOADGEN']) standard (name)
WHERE name NOT IN (SELECT setting FROM control_settings)
