-- The state that each setting has from each instant on. The stored row holds from the beginning.
SELECT DISTINCT ON (setting, since)
       setting, if(version = 0, TIMESTAMPTZ '0001-01-01 00:00:00+00', valid_from) AS since,
       enabled, intensity
FROM (${setting_history})
ORDER BY version DESC
