-- Crosswalk names listed under two or more parameters.
SELECT char_name, list_sort(list(DISTINCT parameter)) AS parameters, count(*) AS n_rows
FROM param_crosswalk GROUP BY char_name HAVING count(DISTINCT parameter) >= 2
