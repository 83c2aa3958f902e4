-- Distinct non-null vocabulary names.
SELECT DISTINCT char_name FROM char_vocab WHERE char_name IS NOT NULL
