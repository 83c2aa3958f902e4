-- The streamed latest-version table equals the batch one.
SELECT result_id, activity_id, org_id, site_id, start_date, start_time, start_tz, characteristic, value, unit, limit_value, limit_unit, detection_condition, comment_text, temperature_basis, media, loaded_at FROM (SELECT *, row_number() OVER (PARTITION BY result_id ORDER BY loaded_at DESC, activity_id DESC NULLS LAST, org_id DESC NULLS LAST, site_id DESC NULLS LAST, start_date DESC NULLS LAST, start_time DESC NULLS LAST, start_tz DESC NULLS LAST, characteristic DESC NULLS LAST, value DESC NULLS LAST, unit DESC NULLS LAST, limit_value DESC NULLS LAST, limit_unit DESC NULLS LAST, detection_condition DESC NULLS LAST, comment_text DESC NULLS LAST, temperature_basis DESC NULLS LAST, media DESC NULLS LAST, loaded_at DESC NULLS LAST) AS rn FROM wq_results) WHERE rn = 1
