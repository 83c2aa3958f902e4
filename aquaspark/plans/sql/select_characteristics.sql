-- Names of the temperature and conductivity groups with their vocabulary check.
SELECT DISTINCT parameter, char_name, char_name IN (SELECT char_name FROM char_vocab WHERE char_name IS NOT NULL) AS is_valid
FROM param_crosswalk WHERE parameter IN ('temperature', 'conductivity')
