-- Rows, sites, characteristics and share of rows per organization.
SELECT org_id, count(*) AS n_records, count(DISTINCT site_id) AS n_sites, count(DISTINCT characteristic) AS n_characteristics,
  count(*) / (SELECT count(*) FROM wq_results) AS share
FROM wq_results GROUP BY org_id
