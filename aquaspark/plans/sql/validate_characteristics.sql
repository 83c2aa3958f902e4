-- Every crosswalk name with its vocabulary check.
SELECT DISTINCT char_name, coalesce(char_name IN (SELECT char_name FROM char_vocab WHERE char_name IS NOT NULL), false) AS is_valid FROM param_crosswalk
