SELECT setting, enabled, intensity, valid_from AS updated_at
FROM (${setting_history})
WHERE valid_to IS NULL
