-- Result characteristics that no crosswalk group maps.
SELECT characteristic, count(*) AS n_records, count(DISTINCT site_id) AS n_sites,
  coalesce(characteristic IN (SELECT char_name FROM char_vocab WHERE char_name IS NOT NULL), false) AS in_vocabulary
FROM wq_results r WHERE NOT EXISTS (SELECT 1 FROM param_crosswalk c WHERE c.char_name = r.characteristic) GROUP BY characteristic
