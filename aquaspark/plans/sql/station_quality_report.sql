-- Station coordinate, datum and id problems per organization.
SELECT org_id, count(*) AS n_stations,
  count(*) FILTER (WHERE lon IS NULL OR lat IS NULL) AS n_no_coords,
  count(*) FILTER (WHERE lon = 0 AND lat = 0) AS n_zero_coords,
  count(*) FILTER (WHERE datum IS NULL OR datum NOT IN ('NAD83', 'WGS84', 'NAD27', 'UNKWN', 'OTHER')) AS n_other_datum,
  count(*) FILTER (WHERE regexp_extract(site_id, '[\pL\pN\pM\p{Pc}]+.*\S', 0) <> '' AND site_id <> regexp_extract(site_id, '[\pL\pN\pM\p{Pc}]+.*\S', 0)) AS n_bad_ids
FROM wq_stations GROUP BY org_id
