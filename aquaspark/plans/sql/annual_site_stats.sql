-- Yearly values per site, parameter and unit.
WITH blanked AS (
  SELECT
    CASE WHEN result_id IN ('', ' ', '<Blank>') THEN NULL ELSE result_id END AS result_id,
    CASE WHEN activity_id IN ('', ' ', '<Blank>') THEN NULL ELSE activity_id END AS activity_id,
    CASE WHEN org_id IN ('', ' ', '<Blank>') THEN NULL ELSE org_id END AS org_id,
    CASE WHEN site_id IN ('', ' ', '<Blank>') THEN NULL ELSE site_id END AS site_id,
    CASE WHEN start_date IN ('', ' ', '<Blank>') THEN NULL ELSE start_date END AS start_date,
    CASE WHEN start_time IN ('', ' ', '<Blank>') THEN NULL ELSE start_time END AS start_time,
    CASE WHEN start_tz IN ('', ' ', '<Blank>') THEN NULL ELSE start_tz END AS start_tz,
    CASE WHEN characteristic IN ('', ' ', '<Blank>') THEN NULL ELSE characteristic END AS characteristic,
    CASE WHEN value IN ('', ' ', '<Blank>') THEN NULL ELSE value END AS value,
    CASE WHEN unit IN ('', ' ', '<Blank>') THEN NULL ELSE unit END AS unit,
    CASE WHEN limit_value IN ('', ' ', '<Blank>') THEN NULL ELSE limit_value END AS limit_value,
    CASE WHEN limit_unit IN ('', ' ', '<Blank>') THEN NULL ELSE limit_unit END AS limit_unit,
    CASE WHEN detection_condition IN ('', ' ', '<Blank>') THEN NULL ELSE detection_condition END AS detection_condition,
    CASE WHEN comment_text IN ('', ' ', '<Blank>') THEN NULL ELSE comment_text END AS comment_text,
    CASE WHEN temperature_basis IN ('', ' ', '<Blank>') THEN NULL ELSE temperature_basis END AS temperature_basis,
    CASE WHEN media IN ('', ' ', '<Blank>') THEN NULL ELSE media END AS media,
    loaded_at
  FROM wq_results
),
formatted AS (
  SELECT
    org_id, site_id, start_date, start_time, start_tz, characteristic,
    value AS value_original, limit_value AS limit_value_original,
    CASE WHEN regexp_full_match(regexp_replace(value, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(value, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS value,
    CASE WHEN regexp_full_match(regexp_replace(limit_value, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(regexp_replace(limit_value, '^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$', '', 'g') AS DOUBLE) END AS limit_value,
    unit, limit_unit, detection_condition, comment_text, temperature_basis, media,
    result_id, activity_id, loaded_at
  FROM blanked
),
cw AS (
  SELECT char_name, min(parameter) AS parameter, count(DISTINCT parameter) AS n_parameters
  FROM param_crosswalk WHERE parameter IN ('temperature', 'conductivity') GROUP BY char_name
),
mapped AS (
  SELECT f.org_id, f.site_id, f.start_date, f.start_time, f.start_tz, f.characteristic, f.value_original, f.limit_value_original, f.value, f.limit_value, f.unit, f.limit_unit, f.detection_condition, f.comment_text, f.temperature_basis, f.media, f.result_id, f.activity_id, f.loaded_at, CASE WHEN cw.n_parameters > 1 THEN error('characteristic maps to several parameters') ELSE cw.parameter END AS parameter
  FROM formatted f LEFT JOIN cw ON f.characteristic = cw.char_name
),
flagged AS (
  SELECT *, coalesce((value IS NULL AND limit_value IS NULL) OR coalesce(contains(lower(detection_condition), 'not reported'), false) OR coalesce(regexp_matches(lower(comment_text), 'analysis lost|not analyzed|not recorded|not collected|no measurement taken'), false), false) AS flag_missing_result FROM mapped
),
deduped AS (SELECT DISTINCT * FROM flagged),
harmonized AS (
  SELECT
    org_id,
    site_id,
    start_date,
    start_time,
    start_tz,
    characteristic,
    value_original,
    limit_value_original,
    CASE WHEN (parameter = 'temperature' AND value IS NOT NULL AND coalesce(contains(lower(unit), 'deg f'), false)) THEN (value - 32.0) * (CAST(5 AS DOUBLE) / CAST(9 AS DOUBLE)) WHEN (parameter = 'conductivity' AND value IS NOT NULL) AND coalesce(unit, limit_unit) = 'mS/cm' THEN value * 1000.0 ELSE value END AS value,
    limit_value,
    CASE WHEN (parameter = 'temperature' AND value IS NOT NULL AND coalesce(contains(lower(unit), 'deg f'), false)) THEN 'deg C' WHEN (parameter = 'conductivity' AND value IS NOT NULL) AND coalesce(unit, limit_unit) IN ('mS/cm', 'umho/cm', 'uS/cm @25C', 'uS/cm') THEN 'uS/cm' WHEN (parameter = 'conductivity' AND value IS NOT NULL) THEN coalesce(unit, limit_unit) ELSE unit END AS unit,
    limit_unit,
    detection_condition,
    comment_text,
    temperature_basis,
    media,
    result_id,
    activity_id,
    loaded_at,
    parameter,
    flag_missing_result
  FROM deduped
),
usable AS (
  SELECT *, CAST(try_strptime(start_date, '%Y-%m-%d') AS DATE) AS sample_date FROM harmonized
  WHERE parameter IS NOT NULL AND value IS NOT NULL AND NOT flag_missing_result AND (regexp_full_match(start_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_strptime(start_date, '%Y-%m-%d') IS NOT NULL)
)
SELECT site_id, parameter, unit, CAST(year(sample_date) AS INTEGER) AS year, count(*) AS n_values, avg(value) AS mean_value, min(value) AS min_value, max(value) AS max_value
FROM usable GROUP BY ALL
