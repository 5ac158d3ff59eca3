-- Each patch once, with the switch and the level that it sets.
WITH bodies AS (
    SELECT DISTINCT seq, ts, setting,
           CASE WHEN json_valid(payload) THEN payload END AS body,
           if(setting = 'LOADGEN', '/running', '/enabled') AS switch_field,
           if(setting = 'LOADGEN', '/rps', '/intensity') AS level_field
    FROM setting_patches
)
SELECT seq, ts, setting,
       CASE WHEN json_type(body, switch_field) = 'BOOLEAN'
            THEN json_extract(body, switch_field)::BOOLEAN
       END AS enabled,
       CASE WHEN json_type(body, level_field) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN least(
                greatest(0, trunc(json_extract(body, level_field)::DOUBLE)),
                CASE WHEN setting = 'LOADGEN' THEN 100 END
            )::BIGINT
       END AS intensity
FROM bodies
