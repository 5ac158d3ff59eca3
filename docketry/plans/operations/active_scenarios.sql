SELECT setting, intensity, if(setting = 'DB_FAILURE_RATE', '%', 'ms') AS unit
FROM (${stream_current_settings})
WHERE enabled AND setting IN ('HIGH_CPU', 'DB_FAILURE_RATE', 'BACKEND_SLOWDOWN')
