-- Raw rows with the parameter of their characteristic (temperature and conductivity groups).
WITH cw AS (
  SELECT char_name, min(parameter) AS parameter, count(DISTINCT parameter) AS n_parameters
  FROM param_crosswalk WHERE parameter IN ('temperature', 'conductivity') GROUP BY char_name
)
SELECT r.result_id, r.activity_id, r.org_id, r.site_id, r.start_date, r.start_time, r.start_tz, r.characteristic, r.value, r.unit, r.limit_value, r.limit_unit, r.detection_condition, r.comment_text, r.temperature_basis, r.media, r.loaded_at, CASE WHEN cw.n_parameters > 1 THEN error('characteristic maps to several parameters') ELSE cw.parameter END AS parameter
FROM wq_results r LEFT JOIN cw ON r.characteristic = cw.char_name
