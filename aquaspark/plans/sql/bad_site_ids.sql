-- Distinct malformed station ids.
SELECT DISTINCT site_id FROM wq_stations WHERE site_id IS NOT NULL
  AND regexp_extract(site_id, '[\pL\pN\pM\p{Pc}]+.*\S', 0) <> '' AND site_id <> regexp_extract(site_id, '[\pL\pN\pM\p{Pc}]+.*\S', 0)
