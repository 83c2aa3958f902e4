-- Blank markers become null in every text column.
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
)
SELECT result_id, activity_id, org_id, site_id, start_date, start_time, start_tz, characteristic, value, unit, limit_value, limit_unit, detection_condition, comment_text, temperature_basis, media, loaded_at FROM blanked
