-- The first raw row per duplicate key in the order of every column, nulls last.
SELECT result_id, activity_id, org_id, site_id, start_date, start_time, start_tz, characteristic, value, unit, limit_value, limit_unit, detection_condition, comment_text, temperature_basis, media, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY org_id, site_id, start_date, start_time, characteristic ORDER BY result_id ASC NULLS LAST, activity_id ASC NULLS LAST, org_id ASC NULLS LAST, site_id ASC NULLS LAST, start_date ASC NULLS LAST, start_time ASC NULLS LAST, start_tz ASC NULLS LAST, characteristic ASC NULLS LAST, value ASC NULLS LAST, unit ASC NULLS LAST, limit_value ASC NULLS LAST, limit_unit ASC NULLS LAST, detection_condition ASC NULLS LAST, comment_text ASC NULLS LAST, temperature_basis ASC NULLS LAST, media ASC NULLS LAST, loaded_at ASC NULLS LAST) AS rn FROM wq_results
) WHERE rn = 1
