WITH versions AS (
    SELECT setting, 0 AS version, enabled, intensity, updated_at AS valid_from FROM control_settings
    UNION ALL
    SELECT setting, row_number() OVER (PARTITION BY setting ORDER BY ts, seq),
           enabled, intensity, ts
    FROM (${parsed_patches})
    WHERE (enabled IS NOT NULL OR intensity IS NOT NULL)
      AND setting IN (SELECT setting FROM control_settings)
)
SELECT setting, version,
       last_value(enabled IGNORE NULLS) OVER in_order AS enabled,
       last_value(intensity IGNORE NULLS) OVER in_order AS intensity,
       valid_from,
       lead(valid_from) OVER in_order AS valid_to
FROM versions
WINDOW in_order AS (PARTITION BY setting ORDER BY version)
