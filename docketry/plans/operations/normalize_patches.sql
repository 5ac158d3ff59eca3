SELECT seq, setting, enabled, intensity,
       CASE
           WHEN enabled IS NULL AND intensity IS NULL THEN 400
           WHEN setting IN (SELECT setting FROM control_settings) THEN 200
           ELSE 404
       END AS code
FROM (${parsed_patches})
