-- The pattern of one white-space character.
'[\x09-\x0D\x{2028}\x{2029}\x{FEFF}\p{Zs}]'
