-- The condition that none of a case's required columns is null.
id IS NOT NULL AND case_number IS NOT NULL AND citizen_name IS NOT NULL AND case_type IS NOT NULL
AND status IS NOT NULL AND priority IS NOT NULL
AND created_at IS NOT NULL AND updated_at IS NOT NULL
